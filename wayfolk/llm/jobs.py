"""Jobs that run each operator with its production settings on a full table in a corpus directory.

Jobs report counts and digests for comparing runs. Call the operators directly to get the texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wayfolk.llm import url_filter
from wayfolk.llm.corpus import read_table
from wayfolk.llm.decontamination import flag_contamination
from wayfolk.llm.licenses import scan_licenses
from wayfolk.llm.mixing import plan_mix
from wayfolk.llm.near_duplicates import cluster_near_duplicates
from wayfolk.llm.neighbours import find_nearest_neighbours
from wayfolk.llm.quality import fit_quality_model, score_documents
from wayfolk.llm.repeats import remove_repeats
from wayfolk.llm.secret_scan import BASE_RULES, scan_secrets
from wayfolk.llm.url_filter import ListedRule
from wayfolk.llm.warc import read_archives, write_archives
from wayfolk.sources import Outputs

LISTED_URL_RULES = (
    ListedRule("allow", "com"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)
MIX_OPTIONS = {"weights": (5, 2, 1), "scale": 1.5, "most_copies": 2}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. One third of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_documents(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word and item counts, and an item digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives under ``<output_dir>/warc``, then read back the record metadata."""
    warc_dir = Outputs(spark, output_dir).path("warc")
    write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    return read_archives(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from labelled pages.

    A page is labelled if it matches a listed rule or its path ends in the ID of a labelled document.
    In the latter case, it counts as blocked if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    should_block = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias(
        "unwanted"
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(should_block)
    rule_verdicts = pages.select(
        "url",
        (url_filter.match_listed_rule(LISTED_URL_RULES).verdict == "block").alias(
            "blocked"
        ),
        regexp_extract(url_filter.path(), r"/(\d+)(/|\.\w+)?$", 1)
        .try_cast("long")
        .alias("doc_id"),
    )
    label_verdicts = (
        rule_verdicts.where("blocked IS NULL")
        .join(labels, "doc_id")
        .select("url", "unwanted")
    )
    mined_rules = url_filter.mine_rules(
        rule_verdicts.select("url", "blocked").union(label_verdicts)
    )
    return url_filter.classify_urls(pages, LISTED_URL_RULES, mined_rules).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled (``taken``) per document for a mix 1.5x the corpus size, with source weights cycling 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, most restrictive licence category and notice spans."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("matches").cast("long").alias("n_notices"),
        concat_ws(",", "licenses").alias("licenses"),
        "terms",
        _format_spans(col("matches"), "license").alias("spans"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Runs sharing an ``output_dir`` are incremental, scanning only new texts and rules."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), output_dir
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_findings(*kinds), "kind"), 256).alias("base_sha256"),
        _format_spans(col("findings"), "kind").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a digest of the remaining text."""
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        url_verdicts,
        benchmark_contamination,
        near_duplicate_groups,
        repeated_passages,
        license_notices,
        secret_findings,
        embedding_neighbours,
        source_mix,
        page_archives,
    )
}


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding.kind.isin(*kinds))


def _format_spans(spans: Column, label_field: str) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
        ),
    )
