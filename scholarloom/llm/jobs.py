"""Jobs that run the corpus operators with production settings on the tables in a source folder.

The tables are ``documents``, ``pages`` and ``benchmark``, each a Parquet file or folder named ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from scholarloom.llm import (
    credentials,
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    tokens,
    url_filter,
)
from scholarloom.llm.lattice import Vocabulary
from scholarloom.llm.minhash import MinHashConfig
from scholarloom.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(
    spark: SparkSession, source: str, *, slop: int = 0
) -> DataFrame:
    """Report each document's word overlap with the benchmark, the items matched, and whether it is contaminated."""
    index = decontamination.index_corpus(read_corpus_table(spark, source, "documents"))
    contamination = decontamination.measure_contamination(
        index, read_corpus_table(spark, source, "benchmark"), slop=slop
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL based on the rules and the trust and distrust propagated to its host via links."""
    return url_filter.evaluate_urls(
        read_corpus_table(spark, source, "pages"), URL_RULES
    )


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each tokenised document piece in the packed training sequences."""
    return packing_manifest(read_corpus_table(spark, source, "documents"), tokenizers)


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return html_extraction.extract_main_text(read_corpus_table(spark, source, "pages"))


def language_predictions(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    documents = read_corpus_table(spark, source, "documents")
    model = language_model(documents, tokenizers)
    predictions = language_id.identify_languages(
        documents.select("doc_id", "text"), model
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts and a digest of strong (standalone) matches."""
    documents = read_corpus_table(spark, source, "documents")
    kinds = [detector.kind for detector in credentials.DETECTORS]
    span = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("place"),
        "kind",
        "strong",
        concat_ws(":", "kind", "start", "end").alias("name"),
    )
    spans_by_doc = (
        credentials.find_secrets(documents)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = coalesce("found", array())

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strong_spans = F.filter(spans, lambda span: span["strong"])
    return (
        documents.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                count_spans(detector.kind)
                for detector in credentials.DETECTORS
                if detector.strong
            ),
            sha2(array_join(strong_spans["name"], ","), 256).alias("base_sha256"),
            array_join(spans["name"], ",").alias("spans"),
        )
    )


def deduplicated_lines(
    spark: SparkSession, source: str, *, min_chars: int = line_dedup.MIN_RUN_CHARS
) -> DataFrame:
    """Remove runs of lines that duplicate earlier text, and list each document's removed runs as ``first-last``."""
    deduplicated = line_dedup.dedup_lines(
        read_corpus_table(spark, source, "documents").select("doc_id", "text"),
        min_chars,
    )
    runs = transform(
        "removed_runs", lambda run: concat_ws("-", run["first"], run["last"])
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        array_join(runs, ",").alias("removed_runs"),
    )


def near_duplicate_components(
    spark: SparkSession, source: str, *, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    documents = read_corpus_table(spark, source, "documents")
    return near_duplicates.find_near_duplicate_groups(
        documents, MinHashConfig(shingle_words)
    )


def divergence_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's base metrics, its divergence from its language's histograms, and whether to keep it."""
    documents = read_corpus_table(spark, source, "documents").select(
        "doc_id", "text", "lang"
    )
    return quality_rules.evaluate_quality(
        documents, quality_rules.build_language_references(documents)
    ).drop("text", "lang")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a quality model trained on heuristic labels, and flag whether to keep it."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return quality_classifier.score_quality(
        documents, quality_classifier.fit_quality_model(documents)
    ).drop("text")


def language_model(
    documents: DataFrame, tokenizers: str | None = None
) -> language_id.LanguageModel:
    """Fit the language identification model on the documents that are not held out."""
    vocabulary = Vocabulary.from_sentencepiece(
        tokens.resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizers)
    )
    return language_id.fit_language_model(documents.filter(~_is_held_out()), vocabulary)


def packing_manifest(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokens.tokenise_into_pieces(
        documents,
        tokens.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
        packing.WINDOW,
    )
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)
