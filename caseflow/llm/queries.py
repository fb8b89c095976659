"""Jobs that apply the corpus operators to whole tables in a folder.

Each takes a session and the folder, and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bpe, exact_dedup, license_scan, packing, secret_scan, simhash, source_divergence, toxicity, url_filter, vector_search
from caseflow.llm.tables import read

#: Share of documents, by hashed id, whose labels the toxicity model never sees.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
TOXIC_FROM = 0.3
#: Sites whose pages are wanted or not whatever their URL says.
SITE_RULES = [
    url_filter.Rule.of("allow", "org/"),
    url_filter.Rule.of("block", "example.org/es/"),
    url_filter.Rule.of("block", "example.org/en/1"),
    url_filter.Rule.of("allow", "com/fr/"),
    url_filter.Rule.of("block", "com/de/"),
]


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the byte-level vocabulary and decoded again, as counts and digests."""
    encoder = bpe.BytePairEncoder.from_file(bpe.rank_file())
    ids = read(spark, folder, "documents").select("doc_id", bpe.encode("text", encoder).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decode("ids", encoder).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = read(spark, folder, "documents").select("doc_id", secret_scan.secret_spans("text").alias("spans"))
    stated = F.filter("spans", lambda s: s["kind"] != "format")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(_joined(stated), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"), counts[3])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, by a model that never saw the held-out labels."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit(docs, read(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one stays for its text, and the hash of that text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(exact_dedup.normalised("text"), 256))
    groups = exact_dedup.exact_duplicates(docs, carry=("text_sha256",))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: which licence, and how close to its usual wording."""
    return license_scan.license_notices(read(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL, and the rule that decided."""
    judged = read(spark, folder, "pages").select("page_id", url_filter.judge("url", SITE_RULES).alias("found"))
    return judged.select("page_id", "found.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 other vectors with the highest inner product."""
    return vector_search.top_k(read(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20, scale=64)


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most typical words."""
    return source_divergence.source_divergence(read(spark, folder, "documents"), least_documents=10, top=10)
