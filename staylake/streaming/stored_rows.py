"""Look up a micro-batch's matching rows in stored tables without a full table scan.

A table's own files are read as a second streaming source, so each stored row enters Spark's state
store once. A batch then accesses state only for its own lookup values. Where state may be missing
or stale, the table is read instead: the writes that the stream hasn't processed yet, or the whole
table if a match comes from a version that has since been replaced.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staylake.operators.dimensions import replace_nan_with_null
from staylake.sources.table import Table

# Captures a batch's number, mode and name. The attempt is omitted, as all hold the same rows.
_SOURCE_BATCH_PATTERN = r"/(\d{10}\.\w+\.[\w-]+)\.\w+(?:/[^/]*)?$"


class Lookup(NamedTuple):
    """A lookup table and its join key columns."""

    table: Table
    on: Sequence[str]

    @property
    def generated_key(self) -> str | None:
        """The surrogate key (the table's first column), or None if that column is a join key."""
        key = self.table.schema.names[0]
        return None if key in self.on else key


def stream_lookup_matches(records: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Stream the state entries matching the records' join keys, for ``resolve_lookup_rows``."""
    entries = (
        _build_state_entries(records, lookup).withColumn("lookup", F.lit(index))
        for index, lookup in enumerate(lookups)
    )
    all_entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entries
    )
    lookup_state = all_entries.groupBy(*all_entries.drop("key", "origin").columns).agg(
        F.expr("min(struct(key, origin)) FILTER (WHERE origin IS NOT NULL) AS first"),
        F.expr("max(origin) FILTER (WHERE overall) AS last_origin"),
        F.expr("max(key) FILTER (WHERE overall) AS last_key"),
    )
    return lookup_state.where("first IS NOT NULL")


def resolve_lookup_rows(
    matches: DataFrame, lookups: Sequence[Lookup]
) -> list[DataFrame]:
    """For each lookup, return a superset of the stored rows that match the batch.

    Each result has the join key columns and any surrogate key, whose maximum is always included.
    """
    summaries = matches.groupBy("lookup").agg(
        F.expr("max(last_origin) AS last_origin"),
        F.expr("collect_set(first.origin) FILTER (WHERE NOT overall) AS origins"),
    )
    summary_by_lookup = {row.lookup: row for row in summaries.collect()}
    return [
        _union_unseen_rows(
            matches.where(f"lookup = {index}"), lookup, summary_by_lookup.get(index)
        )
        for index, lookup in enumerate(lookups)
    ]


def _build_state_entries(records: DataFrame, lookup: Lookup) -> DataFrame:
    """Emit each stored row and input record twice: by join key and by a global ``overall`` key."""
    table = lookup.table
    key_sql = f"bigint({lookup.generated_key or 'NULL'}) AS key"
    sources = {
        f"{table.path}/[0-9]*": f"regexp_extract(_metadata.file_path, r'{_SOURCE_BATCH_PATTERN}')"
    }
    if table.base:
        # Use a glob pattern so that the base can be either a single file or a folder.
        sources["{0}/{{{2}}}".format(*table.base.rstrip("/").rpartition("/"))] = "''"
    entries = records.selectExpr(
        *lookup.on, "bigint(NULL) AS key", "string(NULL) AS origin"
    )
    for path_glob, origin_sql in sources.items():
        table_stream = table.spark.readStream.schema(table.schema).parquet(path_glob)
        entries = entries.union(
            table_stream.selectExpr(*lookup.on, key_sql, origin_sql)
        )
    exploded = replace_nan_with_null(entries).selectExpr(
        "*", "explode(array(false, true)) AS overall"
    )
    return exploded.withColumns(
        {name: F.expr(f"if(overall, NULL, {name})") for name in lookup.on}
    )


def _union_unseen_rows(
    matches: DataFrame, lookup: Lookup, summary: Row | None
) -> DataFrame:
    table = lookup.table
    surrogate_key = lookup.generated_key
    columns = [surrogate_key, *lookup.on] if surrogate_key else list(lookup.on)
    origin_by_folder = {
        f: "" if f == table.base else re.search(_SOURCE_BATCH_PATTERN, f)[1]
        for f in table.folders()
    }
    if summary is None or not set(summary.origins) <= set(origin_by_folder.values()):
        return table.read().select(columns)

    last_batch_number = summary.last_origin.partition(".")[0]
    unseen_folders = [
        f
        for f, origin in origin_by_folder.items()
        if last_batch_number <= origin != summary.last_origin
    ]
    if surrogate_key:
        matches = matches.withColumn(
            surrogate_key, F.expr("if(overall, last_key, first.key)")
        )
    return matches.select(columns).union(table.scan(unseen_folders).select(columns))
