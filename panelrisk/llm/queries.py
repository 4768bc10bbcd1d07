"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language,
    licenses,
    manifest,
    mixing,
    near_duplicates,
    neighbours,
    recipe,
    sharding,
    spelling,
    toxicity,
    warc,
)
from panelrisk.llm.tables import text_or_empty
from panelrisk.operators.frames import stored
from panelrisk.session import scratch_folder
from panelrisk.sources.tables import read_table

# The license report counts and locates exact matches of these phrases.
BASE_PHRASES = ("mit license", "apache license", "general public license")

TOXICITY_THRESHOLD = 0.7


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether to keep it."""
    return near_duplicates.find_near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact matches of the
    base phrases. ``labels`` covers all notices, including misspelled ones, and ``score`` is the
    similarity of the best match, or 0 if there is none.
    """

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(docs, recipe.fit_language_model(docs))
    held_out = recipe.is_language_holdout().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. ``law`` records that shards are balanced by bytes.

    Changing the shard count recomputes all assignments, so ``grown_shard`` is always null.
    """
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.record_bytes().alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("content"),
    )
    sharded = sharding.assign_shards(
        stored(digests, "digests"), recipe.SHARDS, "size", ["content"]
    )
    return sharded.drop("content").withColumn("grown_shard", F.lit(None).cast("int"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.find_nearest_neighbours(
        index, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, recipe.source_weights(docs), recipe.word_count())
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The ``held_out`` third of labels is not used in training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = recipe.is_toxicity_holdout()
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, read them back, and return each record's metadata."""
    output_dir = output or scratch_folder(spark, "archive")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_proofs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the Merkle manifest and return each document's leaf and inclusion proof."""
    output_dir = output or scratch_folder(spark, "manifest")
    doc_manifest = manifest.write_manifest(
        read_table(spark, data_dir, "documents"), output_dir
    )
    proofs = manifest.with_proofs(doc_manifest, doc_manifest.leaves)
    return proofs.selectExpr(
        "id AS doc_id", "source", "leaf", "subroot", "root", "proof"
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of seven or more letters in the documents to its canonical spelling."""
    docs = read_table(spark, data_dir, "documents")
    return spelling.find_spelling_variants(spelling.extract_word_occurrences(docs))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.85 Jaccard over four-word shingles."""
    return jaccard_join.find_similarity_components(
        read_table(spark, data_dir, "documents")
    )
