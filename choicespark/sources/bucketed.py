"""Large tables that are written once, bucketed by join key, so that later joins on that key do not shuffle them.

Spark reads bucketing metadata only from its catalog. The bucket spec is therefore also saved next to the data files,
so that any session can register the table in its own catalog.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from choicespark.sources import files

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table with its ``name`` in the session catalog and a fingerprint of its ``source`` data."""

    rows: DataFrame
    name: str
    keys: Sequence[str]
    buckets: int
    source: str

    @classmethod
    def write(
        cls,
        df: DataFrame,
        out_dir: str,
        table: str,
        keys: Sequence[str],
        buckets: int,
        source: str = "",
        expand_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> BucketedTable:
        """Write ``<out_dir>/<table>.parquet`` with one sorted file per bucket, overwriting any previous output.

        ``expand_rows`` expands each input row into the rows to store and must preserve the key. It runs after the
        shuffle, so only the compact form is shuffled.
        """
        spark = df.sparkSession
        buckets = min(buckets, MAX_BUCKETS)
        path = files.qualify_path(
            spark, files.claim_output_path(spark, out_dir, f"{table}.parquet")
        )
        name = _catalog_name(table, path)
        df = expand_rows(df.repartition(buckets, *keys))
        writer = df.write.bucketBy(buckets, *keys).sortBy(*keys)
        writer.saveAsTable(name, "parquet", "overwrite", path=path)
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "keys": list(keys),
            "buckets": buckets,
            "source": source,
        }
        files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
        return cls(spark.table(name), name, keys, buckets, source)

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str, table: str
    ) -> BucketedTable | None:
        """Register and return a table saved by ``write`` in any session, or None if it is missing or incomplete."""
        path = files.qualify_path(spark, f"{out_dir}/{table}.parquet")
        layout_json = files.exists(spark, f"{path}/{_LAYOUT_FILE}") and files.read_text(
            spark, f"{path}/{_LAYOUT_FILE}"
        )
        if not layout_json:
            return None
        layout = json.loads(layout_json)
        name = _catalog_name(table, path)
        keys_sql = ", ".join(f"`{key}`" for key in layout["keys"])
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        # The table is external, so this keeps the data and only drops metadata another session may have made stale.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({layout.pop('columns')}) USING parquet CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql})"
            f" INTO {layout['buckets']} BUCKETS LOCATION '{escaped_path}'"
        )
        return cls(spark.table(name), name, **layout)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to this table on the bucket keys. Only ``df`` is shuffled, to match the table's buckets."""
        return df.repartition(self.buckets, *self.keys).join(
            self.rows, list(self.keys), how
        )


def _catalog_name(table: str, path: str) -> str:
    return f"{table}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
