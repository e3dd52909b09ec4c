"""Content-addressed web archive that deduplicates payloads by SHA-256 and preserves headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.errors import SchemaError
from ledgerdock.llm.rows import releasing_shuffles, store
from ledgerdock.llm.warc import base32_sha1, header_field
from ledgerdock.operators.key_filter import anti_join_by_keys
from ledgerdock.operators.skew import join_lookup


@dataclass(frozen=True)
class ContentArchive:
    """Two Parquet tables under `path`: heads (origin, head, digest) and payloads (digest, payload).

    Records use the format described in `ledgerdock.llm.warc` and round-trip byte for byte.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, records_df: DataFrame, path: str) -> ContentArchive:
        """Archive records in a new directory, keeping duplicates. Null payloads become empty."""
        archive = cls(records_df.sparkSession, path)
        records_df = _with_payload_digest(records_df)
        archive._write(records_df, records_df, "errorifexists")
        return archive

    def add(self, records_df: DataFrame) -> None:
        """Append records, such as a later crawl, writing only payloads not already stored.

        The origin column must match the stored type. Assumes a single writer at a time.
        """
        input_type, stored_type = (
            df.select("origin").dtypes[0][1] for df in (records_df, self.heads())
        )
        if input_type != stored_type:
            raise SchemaError(
                f"the origins in {self.path} are {stored_type}, not {input_type}"
            )
        records_df = _with_payload_digest(records_df)
        new_payloads_df = anti_join_by_keys(
            records_df, self.payloads().select("digest"), ["digest"]
        )
        self._write(records_df, new_payloads_df, "append")

    def heads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/heads")

    def payloads(self) -> DataFrame:
        """Return digest and payload. Reading a payload fails if it does not match its digest."""
        df = self.spark.read.parquet(f"{self.path}/payloads")
        is_intact = _content_digest(F.col("payload")) == F.col("digest")
        return df.withColumn(
            "payload", _payload_or_raise(is_intact, F.col("payload"), "is damaged")
        )

    def records(self) -> DataFrame:
        """Return the original records (origin, head, payload). A missing payload fails the job."""
        joined_df = join_lookup(self.heads(), self.payloads(), ["digest"], "left")
        payload = _payload_or_raise(
            F.isnotnull("payload"), F.col("payload"), "is missing"
        )
        return joined_df.select("origin", "head", payload.alias("payload"))

    def inventory(self) -> DataFrame:
        """Reconstruct each record, validate it against its header, and return its metadata.

        Returns origin, record_type, target_uri, payload_bytes, payload_digest (base-32 SHA-1) and
        refers_to. A revisit record takes its payload size and digest from the record whose origin
        is refers_to; all three are null if that record is not in this archive. The job fails if
        a SHA-1 in WARC-Payload-Digest does not match the payload.
        """
        head = F.col("head")
        metadata_df = self.records().select(
            "origin",
            header_field(head, "WARC-Type").alias("record_type"),
            header_field(head, "WARC-Target-URI").alias("target_uri"),
            header_field(head, "WARC-Record-ID").alias("record_id"),
            header_field(head, "WARC-Refers-To").alias("original_id"),
            header_field(head, "WARC-Payload-Digest").alias("declared"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
        metadata_df = store(metadata_df, "records")
        is_revisit = F.col("record_type").eqNullSafe("revisit")
        original = F.struct(
            F.col("origin").alias("refers_to"), "payload_bytes", "payload_digest"
        )
        originals = metadata_df.where(~is_revisit).groupBy(
            F.col("record_id").alias("original_id")
        )
        originals = originals.agg(F.min(original).alias("it")).select(
            "original_id", "it.*"
        )
        revisits_df = metadata_df.where(is_revisit).drop(
            "payload_bytes", "payload_digest"
        )
        revisits_df = join_lookup(
            revisits_df, store(originals, "originals"), ["original_id"], "left"
        )

        declared = F.upper("declared")
        actual = F.col("payload_digest")
        digest_mismatch = declared.rlike("^SHA1:[A-Z2-7]{32}$") & ~declared.endswith(
            actual
        )
        error = F.raise_error(
            F.format_string("record %s has a wrong payload digest", "record_id")
        )
        return (
            metadata_df.where(~is_revisit)
            .unionByName(revisits_df, allowMissingColumns=True)
            .withColumn(
                "payload_digest", F.when(digest_mismatch, error).otherwise(actual)
            )
            .drop("record_id", "original_id", "declared")
        )

    def _write(
        self, records_df: DataFrame, new_payloads_df: DataFrame, mode: str
    ) -> None:
        """Write payloads before headers so that a header is never stored without its payload."""
        # Map-side deduplication means each payload is shuffled at most once per task.
        payloads_df = new_payloads_df.select("digest", "payload").dropDuplicates(
            ["digest"]
        )
        with releasing_shuffles(self.spark):
            payloads_df.write.parquet(f"{self.path}/payloads", mode, compression="zstd")
            records_df.drop("payload").write.parquet(
                f"{self.path}/heads", mode, compression="zstd"
            )


def _with_payload_digest(records_df: DataFrame) -> DataFrame:
    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    return records_df.select(
        "origin", "head", payload, _content_digest(payload).alias("digest")
    )


def _content_digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _payload_or_raise(condition: Column, payload: Column, reason: str) -> Column:
    message = F.format_string(f"the archived payload %s {reason}", F.hex("digest"))
    return F.when(condition, payload).otherwise(F.raise_error(message))
