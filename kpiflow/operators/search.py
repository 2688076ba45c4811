"""Message search, newest-first selection and keyset paging over the message view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions import text as X
from kpiflow.functions import times as T
from kpiflow.operators.kpi import as_timestamp
from kpiflow.operators.sequences import global_positions


def search_messages(messages: DataFrame, topic: str, since=None, text: str = "message_text",
                    ts: str = "created_utc") -> DataFrame:
    """Messages whose tokens contain every term of ``topic``; optionally at or after ``since``."""
    out = messages.where(X.matches_topic(F.col(text), topic))
    if since is not None:
        out = out.where(F.col(ts) >= as_timestamp(since))
    return out


def tag_topics(messages: DataFrame, topics: Sequence[str], text: str = "message_text", tags: str = "_topics") -> DataFrame:
    """Messages that match at least one of ``topics``, with all they match in the array ``tags``.

    A text's distinct tokens are looked up in one table of all topics' terms, so the work per text does not grow
    with the number of topics. Rows must differ in some column.
    """
    terms = F.array_distinct(X.topic_terms(F.col("topic")))
    wanted = (messages.sparkSession.range(1).select(F.explode(F.lit(list(topics)).cast("array<string>")).alias("topic")).distinct()
              .select(F.col("topic").alias("_topic"), F.size(terms).alias("_terms"), F.explode(terms).alias("_term")))
    tokens = messages.withColumn("_term", F.explode(F.array_distinct(X.word_tokens(text))))
    found = tokens.join(wanted, "_term").groupBy(*messages.columns, "_topic", "_terms").agg(F.count("*").alias("_found"))
    return (found.where("_found = _terms").groupBy(*messages.columns)
            .agg(F.array_sort(F.collect_list("_topic")).alias(tags)))


def newest(messages: DataFrame, n: int | None, ts: str = "created_utc", key: str = "message_ID",
           rank: str = "rank") -> DataFrame:
    """The ``n`` newest rows by (time, id) descending with ``rank`` 1 for the newest.

    With ``n`` the selection is a distributed top-k; without, every row is
    ranked with :func:`global_positions`.
    """
    order = [F.col(ts).desc(), F.col(key).desc()]
    if n is not None:
        if n <= 0:
            return messages.limit(0).withColumn(rank, F.lit(None).cast("long"))
        top = messages.orderBy(*order).limit(int(n))
        # At most n rows reach this window, which numbers them in one small partition.
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return global_positions(messages, order, name=rank)


def page_before(messages: DataFrame, max_id: int, n: int = 100, key: str = "message_ID", rank: str = "rank") -> DataFrame:
    """Keyset page: the ``n`` largest ids at or below ``max_id``, rank 1 for the largest."""
    page = messages.where(F.col(key) <= F.lit(int(max_id))).orderBy(F.col(key).desc()).limit(int(n))
    # The page holds at most n rows, so numbering it in one partition is bounded.
    return page.withColumn(rank, F.row_number().over(Window.orderBy(F.col(key).desc())))


def page_all(messages: DataFrame, page_size: int = 100, key: str = "message_ID") -> DataFrame:
    """Every row numbered into pages of ``page_size`` by id descending (page 1 = largest ids).

    Equivalent to following keyset pages until one comes back short, but
    computed in one distributed pass from each row's rank.
    """
    ranked = global_positions(messages, [F.col(key).desc()], name="_r")
    p = F.lit(int(page_size))
    return ranked.select(
        (F.floor((F.col("_r") - 1) / p) + 1).cast("long").alias("page_number"),
        (F.pmod(F.col("_r") - 1, p) + 1).cast("int").alias("position"),
        *[c for c in messages.columns],
    )


def union_batches(batches, key: str | None = None) -> DataFrame:
    """Concatenate result pages by column name (missing columns become null), optionally once per ``key``."""
    batches = list(batches)
    if not batches:
        raise ValueError("no batches to combine")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out.dropDuplicates([key]) if key else out
