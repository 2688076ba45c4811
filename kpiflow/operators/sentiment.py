"""Lexicon sentiment scoring as a table job.

A text is split at white space into pieces. A piece is polar when it equals a
lexicon token, both lower-cased, or does once the characters other than letters and
digits at its ends are stripped. A polar piece weighs ``|valence| + 1``; any
other piece weighs 1 and is neutral. The positive, negative and neutral shares
are each class's weight over the total, rounded half up to two places from the
exact ratio. Null or blank text scores (0, 0, 0).

Pieces are exploded and looked up in the lexicon with joins that Spark plans by
the lexicon's size. The per-message sums are aggregated on the
message key, with partial sums formed before any exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import text as X

# Piece weights are summed in millionths.
MICRO = 1_000_000

# Modifier rules of the rule-based scorer (Hutto and Gilbert, ICWSM 2014):
# a degree word among the three pieces before a polar word adds or removes its
# weight, less the further away it stands (DEGREE_FADING), an ALL-CAPS polar
# word in a mixed-case text gains CAPS_BOOST, the nearest negation among the
# three preceding pieces scales the valence by its factor, pieces before 'but'
# weigh BEFORE_BUT and after it AFTER_BUT, and each '!' (up to four) adds
# EXCLAMATION_BOOST to the stronger side.
DEGREE_FADING = (1.0, 0.95, 0.9)
CAPS_BOOST = 0.733
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_BOOST = 0.292
EXCLAMATION_CAP = 4


def _lexicon_sides(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two renamed copies of the lower-cased lexicon; Spark decides by its size how to join them.

    Of tokens that differ only in case, the highest valence counts.
    """
    lexicon = lexicon.groupBy(F.lower("token").alias("token")).agg(F.max("valence").alias("valence"))
    first, second = (lexicon.select(F.col("token").alias(f"_tok_{name}"), F.col("valence").alias(f"_val_{name}"))
                     for name in ("a", "b"))
    return first, second


def _plain_end(ch: Column) -> Column:
    """True for an unaccented letter or a digit; other letters take the slower way through the regex."""
    return ch.between("a", "z") | ch.between("A", "Z") | ch.between("0", "9")


def _lookup(pieces: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Valence of each piece: its lower-cased form, else its stripped lower-cased form."""
    direct, stripped = _lexicon_sides(lexicon)
    # The stripped form differs from the piece only when an end character may
    # be neither a letter nor a digit; other pieces skip the regex and the
    # second lookup (a null key probes nothing).
    piece = F.col("_piece")
    keyed = pieces.withColumn("_k1", F.lower(piece)).withColumn(
        "_k2", F.when(~(_plain_end(F.substring(piece, 1, 1)) & _plain_end(F.substring(piece, -1, 1))),
                      F.lower(X.strip_edges(piece))))
    joined = keyed.join(direct, F.col("_k1") == F.col("_tok_a"), "left")
    joined = joined.join(stripped, F.col("_k2") == F.col("_tok_b"), "left")
    return joined.withColumn("_val", F.coalesce("_val_a", "_val_b").cast("decimal(20,6)"))


def _valued_pieces(messages: DataFrame, lexicon: DataFrame, key: str, text: str, carry: Sequence[str]) -> DataFrame:
    """One row per piece (or one null piece for a blank text) with its lexicon valence."""
    exploded = messages.select(key, *carry, F.explode_outer(X.pieces(F.col(text))).alias("_piece"))
    return _lookup(exploded, lexicon)


def _shares(pos: Column, neg: Column, neu: Column) -> list[Column]:
    total = pos + neg + neu
    return [
        F.when(total > 0, N.exact_share_half_up(pos, total)).otherwise(F.lit(0.0)).alias("pos"),
        F.when(total > 0, N.exact_share_half_up(neg, total)).otherwise(F.lit(0.0)).alias("neg"),
        F.when(total > 0, N.exact_share_half_up(neu, total)).otherwise(F.lit(0.0)).alias("neu"),
    ]


def score_texts(messages: DataFrame, lexicon: DataFrame, key: str = "message_ID", text: str = "message_text",
                carry: Sequence[str] = ()) -> DataFrame:
    """``key, carry..., pos, neg, neu`` for every row of ``messages`` (one row per key)."""
    pieces = _valued_pieces(messages, lexicon, key, text, carry)
    # Weights in millionths as whole numbers: exact for valences with up to six
    # decimals, and summed as longs.
    micro = (F.col("_val") * F.lit(MICRO)).cast("long")
    present = F.col("_piece").isNotNull()
    weight = F.abs(micro) + F.lit(MICRO)
    zero = F.lit(0).cast("long")
    sums = pieces.groupBy(key, *carry).agg(
        F.sum(F.when(present & (micro > 0), weight).otherwise(zero)).alias("_p"),
        F.sum(F.when(present & (micro < 0), weight).otherwise(zero)).alias("_n"),
        F.sum(F.when(present & (micro.isNull() | (micro == 0)), F.lit(MICRO)).otherwise(zero)).alias("_u"),
    )
    return sums.select(key, *carry, *_shares(F.col("_p"), F.col("_n"), F.col("_u")))


def _with_modifiers(pieces: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Add _degree1.._degree3 and _negation1.._negation3: what the pieces before a polar one do to it.

    Only polar pieces carry neighbours to look up, so all others probe nothing.
    """
    def weight(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("weight")))

    known = modifiers.groupBy(F.lower("token").alias("_word")).agg(
        weight("degree").alias("_degree"), weight("negation").alias("_negation"))
    for i in (1, 2, 3):
        one = known.select(*[F.col(c).alias(f"{c}{i}") for c in known.columns])
        pieces = (pieces.withColumn(f"_p{i}", F.when(F.col("_val").isNotNull(), F.col(f"_p{i}")))
                  .join(one, F.col(f"_p{i}") == F.col(f"_word{i}"), "left"))
    return pieces


def score_texts_with_rules(messages: DataFrame, lexicon: DataFrame, modifiers: DataFrame, key: str = "message_ID",
                           text: str = "message_text", carry: Sequence[str] = ()) -> DataFrame:
    """Like :func:`score_texts`, with the degree, capitals, negation, 'but' and '!' rules.

    ``modifiers`` (token, kind, weight) holds the words of kind ``degree``, whose
    weight is added to a valence, and ``negation``, whose weight multiplies it.
    Each piece is exploded together with its three predecessors (lower-cased
    and stripped) and the position of the first 'but', all taken from arrays
    built once per message, so the work stays linear in the text length and
    needs no extra shuffle.
    """
    t = F.col(text)
    arr = X.pieces(t)
    norm = F.transform(arr, lambda p: F.lower(X.strip_edges(p)))
    prepared = messages.select(
        key, *carry, arr.alias("_arr"), norm.alias("_norm"),
        ((t != F.upper(t)) & (t != F.lower(t))).alias("_mixed"),
        F.least(F.size(F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit("!"), 0)),
                F.lit(EXCLAMATION_CAP)).alias("_bangs"),
    )
    prepared = prepared.withColumn("_but", F.array_position(F.col("_norm"), "but"))

    def prev(i: int, k: Column) -> Column:
        return F.when(k - i >= 1, F.element_at(F.col("_norm"), (k - i).cast("int")))

    contexts = F.transform(F.col("_arr"), lambda p, i: F.struct(
        p.alias("piece"), (i + 1).alias("at"),
        prev(1, i + 1).alias("p1"), prev(2, i + 1).alias("p2"), prev(3, i + 1).alias("p3")))
    exploded = prepared.select(key, *carry, "_mixed", "_bangs", "_but",
                               F.explode_outer(contexts).alias("_c"))
    exploded = exploded.select(key, *carry, "_mixed", "_bangs", "_but", F.col("_c.piece").alias("_piece"),
                               F.col("_c.at").alias("_at"), F.col("_c.p1").alias("_p1"), F.col("_c.p2").alias("_p2"),
                               F.col("_c.p3").alias("_p3"))
    pieces = _with_modifiers(_lookup(exploded, lexicon), modifiers)

    val = F.col("_val").cast("double")
    sign = F.signum(val)
    degree = F.lit(0.0)
    for i, fading in enumerate(DEGREE_FADING, 1):
        degree = degree + F.coalesce(F.col(f"_degree{i}"), F.lit(0.0)) * F.lit(fading)
    raw = F.col("_piece")
    has_letters = F.lower(raw) != F.upper(raw)
    caps = F.when(has_letters & (raw == F.upper(raw)) & F.col("_mixed"), F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
    adjusted = val + sign * (degree + caps)
    adjusted = adjusted * F.coalesce("_negation1", "_negation2", "_negation3", F.lit(1.0))
    but_at, at = F.col("_but"), F.col("_at")
    adjusted = (F.when((but_at > 0) & (at < but_at), adjusted * F.lit(BEFORE_BUT))
                .when((but_at > 0) & (at > but_at), adjusted * F.lit(AFTER_BUT)).otherwise(adjusted))
    present = raw.isNotNull()
    polar = present & val.isNotNull() & (val != 0)
    weight = F.abs(adjusted) + F.lit(1.0)
    sums = pieces.groupBy(key, *carry).agg(
        F.sum(F.when(polar & (adjusted > 0), weight).otherwise(F.lit(0.0))).alias("_p"),
        F.sum(F.when(polar & (adjusted < 0), weight).otherwise(F.lit(0.0))).alias("_n"),
        F.sum(F.when(present & (~polar | (adjusted == 0)), F.lit(1.0)).otherwise(F.lit(0.0))).alias("_u"),
        F.max("_bangs").alias("_bangs"),
    )
    boost = F.col("_bangs") * F.lit(EXCLAMATION_BOOST)
    p = F.when((F.col("_p") > 0) & (F.col("_p") >= F.col("_n")), F.col("_p") + boost).otherwise(F.col("_p"))
    n = F.when((F.col("_n") > 0) & (F.col("_n") > F.col("_p")), F.col("_n") + boost).otherwise(F.col("_n"))
    u = F.col("_u")
    total = p + n + u
    return sums.select(
        key, *carry,
        F.when(total > 0, F.round(p / total, 2)).otherwise(F.lit(0.0)).alias("pos"),
        F.when(total > 0, F.round(n / total, 2)).otherwise(F.lit(0.0)).alias("neg"),
        F.when(total > 0, F.round(u / total, 2)).otherwise(F.lit(0.0)).alias("neu"),
    )
