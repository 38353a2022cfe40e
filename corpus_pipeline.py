"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last preserve the ``documents`` schema. Every stage processes texts without truncation, treats duplicate rows
identically, never drops a row for having a null id, and returns empty output for empty input. Extra columns pass
through unchanged, regardless of their names, until the last stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.language_id import fit_language_filters, with_languages
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import read_corpus_table
from tillhouse.llm.staged_runs import StagedRun
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tokenization import resolve_tokenizer_path, with_token_ids
from tillhouse.runtime import new_workspace, repartition_small_input

MIN_LANGUAGE_SCORE = 0.3
PASSAGE_WORDS = 50
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label and drop texts that match no known language.

    Null texts and texts without letters are dropped. Unlabelled rows are scored like any other. If no row is labelled,
    there is no training data, so all texts containing a letter are kept.
    """
    docs = repartition_small_input(docs, "doc_id")
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = with_languages(docs.select("text", F.struct("*").alias("row")), filters)
    return scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (5-word shingles, Jaccard >= 0.8) and all unmatched rows."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for shortened texts. Other rows, including null and empty texts, are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df, PASSAGE_WORDS).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_small_input(docs, "doc_id"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces, with token ids, into sequences. Null texts are treated as empty."""
    tokenized_df = with_token_ids(
        repartition_small_input(docs, "doc_id"),
        resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pack_documents(tokenized_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back.

    Output goes to ``target``, or by default to a new workspace in the shared directory. A rerun with the same target
    resumes after the last completed stage, and raises ``BatchInputChangedError`` if the documents or the benchmark
    have changed.
    """
    inputs = {
        name: read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "benchmark")
    }
    staged_run = StagedRun(spark, target or new_workspace(spark, "corpus"), STAGES)
    if target:
        staged_run.claim(inputs)
    return staged_run.finish(inputs["documents"], sf_dir)
