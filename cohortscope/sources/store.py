"""A table kept between runs as numbered versions plus a small manifest.

Each commit writes its parts to ``<path>/v=<n>/<part>`` and then appends one row
to ``<path>/_manifest``.  Readers take the newest version in the
manifest, so a run that dies between the two writes leaves the previous version
current, and a rerun overwrites the half-written folder.  Plain Parquet on any
Hadoop filesystem; no table format is needed.

Large parts are split into buckets by a hash of the subject.  A version writes only the
buckets that its rows fall into; for the others the manifest names the version that holds them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# mark: the load position (microseconds since the epoch) covered by the version.
# split: per split part its schema and the version holding each bucket, as JSON.
MANIFEST_SCHEMA = "version bigint, mark bigint, committed_at timestamp, split string"

BUCKETS = 64


@dataclass
class SplitPart:
    schema: T.StructType
    versions: dict[int, int]


@dataclass
class Version:
    number: int
    mark: int | None
    split: dict[str, SplitPart] = field(default_factory=dict)


def bucket_of(subject: str = "subject_id") -> Column:
    return F.pmod(F.xxhash64(subject), F.lit(BUCKETS)).cast("int")


def buckets_in(rows: DataFrame, subject: str = "subject_id") -> list[int]:
    """The buckets that ``rows`` fall into."""
    return [r[0] for r in rows.select(bucket_of(subject).alias("bucket")).distinct().collect()]


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_manifest"

    def part_path(self, version: int, part: str) -> str:
        return f"{self.path}/v={version:08d}/{part}"

    def current(self, before: int | None = None) -> Version | None:
        """The newest committed version (strictly below ``before`` if given)."""
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return None
        if before is not None:
            manifest = manifest.where(manifest.version < before)
        row = manifest.orderBy(manifest.version.desc(), manifest.committed_at.desc()).limit(1).collect()
        if not row:
            return None
        split = {part: SplitPart(T.StructType.fromJson(s["schema"]), {int(b): v for b, v in s["versions"].items()})
                 for part, s in json.loads(row[0]["split"] or "{}").items()}
        return Version(row[0]["version"], row[0]["mark"], split)

    def read(self, version: Version | None, part: str, buckets: Collection[int] | None = None) -> DataFrame | None:
        """A part as of ``version``; of a split part only ``buckets`` if given."""
        if version is None:
            return None
        if part not in version.split:
            return self.spark.read.parquet(self.part_path(version.number, part))
        held = version.split[part]
        paths = [f"{self.part_path(v, part)}/bucket={b}" for b, v in held.versions.items() if buckets is None or b in buckets]
        return self.spark.read.schema(held.schema).parquet(*paths) if paths else self.spark.createDataFrame([], held.schema)

    def write_split(self, number: int, part: str, rows: DataFrame, base: Version | None) -> SplitPart:
        """Write the buckets found in ``rows``, whole, for version ``number``; ``base`` goes on holding the others."""
        path = self.part_path(number, part)
        # Small buckets come to one file each, large ones to several.
        rows.withColumn("bucket", bucket_of()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        placed = T.StructType([*rows.schema.fields, T.StructField("bucket", T.IntegerType())])
        written = self.spark.read.schema(placed).parquet(path).select("bucket").distinct().collect()
        held = base.split[part].versions if base is not None and part in base.split else {}
        return SplitPart(rows.schema, {**held, **{r["bucket"]: number for r in written}})

    def commit(self, number: int, parts: dict[str, DataFrame], mark: int | None,
               split: dict[str, SplitPart] | None = None) -> Version:
        for part, df in parts.items():
            df.write.mode("overwrite").parquet(self.part_path(number, part))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        split = split or {}
        held = json.dumps({part: {"schema": s.schema.jsonValue(), "versions": s.versions} for part, s in split.items()})
        entry = self.spark.createDataFrame([(number, mark, now, held)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return Version(number, mark, split)
