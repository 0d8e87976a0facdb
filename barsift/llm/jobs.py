"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id,
url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Where an operator's
output is as large as its input, the job returns counts and digests that can be used to compare runs or corpora.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barsift.llm import (
    bpe,
    chat,
    compression_classifier,
    packing,
    quality_rules,
    search,
    simhash,
    url_filter,
)
from barsift.llm.chat_repair import COUNT_COLUMNS, repair_conversations
from barsift.llm.digests import sha256_of_parts
from barsift.llm.frames import build_struct, to_text, with_struct_fields, to_words
from barsift.llm.neighbours import find_nearest_neighbours
from barsift.llm.prefix_trie import build_trie
from barsift.llm.substrings import remove_repeated_passages
from barsift.llm.token_counts import count_tokens
from barsift.llm.tokenizing import tokenizer_path
from barsift.llm.url_filter import UrlRule
from barsift.runtime import Scratch, repartition_if_small, stage_as_parquet
from barsift.sources.files import count_input_files
from barsift.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
N_FOLDS = 5
QUERY_STRIDE, VECTOR_QUERY_STRIDE = 50, 100
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table that has fewer input files than cores, since its rows are expensive to process."""
    has_few_files = (
        count_input_files(df) < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_if_small(df) if has_few_files else df


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the held-out fold: the 20% of documents whose labels are never used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> compression_classifier.CompressionClassifier:
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return compression_classifier.fit_classifier(
        read(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the compression classifier and flag those held out from training."""
    model = train_quality_classifier(spark, data_dir)
    scored = compression_classifier.score_quality(
        read_documents(spark, data_dir), model
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then hash the turns and loss text parsed back from each conversation's transcript and mask.

    SHA-256 cannot be computed in parts, so this audit, unlike the formatting, needs a conversation to fit in one row.
    """
    parsed = build_struct(
        turns=chat.parse_turns(col("transcript"), col("role_before")),
        loss=chat.extract_loss_text(col("transcript"), col("loss_spans")),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part = build_struct(part=col("part"), turns=array_join(lines, ""), loss=col("loss"))
    conversations = (
        with_struct_fields(chat.format_chats(turns), parsed)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length("loss")).alias("loss_chars"),
            F.sum(length("transcript")).alias("formatted_chars"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against per-language profiles fitted on the corpus."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality_rules.apply_quality_rules(
        documents, quality_rules.fit_profiles(documents)
    ).drop("text", "lang")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduped = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    remaining_text = array_join(to_words(to_text("text")), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Query with the full text of every 50th document and rank all documents by BM25, including the query document."""
    documents = read(spark, data_dir, "documents")
    with Scratch(spark) as scratch:
        index = scratch.table(
            "index", lambda: search.build_index(repartition_to_cores(documents))
        )
        return search.search(
            index,
            documents.filter(col("doc_id") % QUERY_STRIDE == 0),
            k=k,
            id_col="doc_id",
        )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to how many of its host's pages the classifier rejects."""
    pages = repartition_to_cores(read(spark, data_dir, "pages"))
    page_labels = url_filter.label_pages(
        pages, train_quality_classifier(spark, data_dir)
    )
    return url_filter.filter_urls(
        pages.select("page_id", "url"), page_labels, URL_RULES
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each chunk's position and a checksum of its token ids."""
    return pack_and_checksum(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_bytes"
    )


def pack_and_checksum(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = packing.pack_documents(
        documents, tokenizer, sequence_length=CONTEXT_TOKENS
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_bytes",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash the token ids and the decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode_texts(
        read_documents(spark, data_dir), tokenizer, decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of every 100th vector, excluding self-matches."""
    vectors = repartition_to_cores(read(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % VECTOR_QUERY_STRIDE == 0), k
    )


def audit_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes for ``turns``, each with a digest of the ids of the conversations that end there."""
    trie = build_trie(turns, conversations=conversations)
    node_keys = ["conv_id", "depth"]
    member_ids = array_join(col("members").cast("array<string>"), ",")
    digests = sha256_of_parts(
        trie.endings, node_keys, col("members")[0], member_ids, ","
    )
    summary_cols = [
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return trie.nodes.join(digests, node_keys, "left").select(
        *node_keys, *summary_cols, _coalesce_empty_digest("sha256").alias("ends_sha256")
    )


def audit_repairs(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Repair ``turns`` and return each conversation's fault counts, edits and a digest of the result.

    Every id in ``conversations`` gets a row, even if it has no turns.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    is_single_part = col("n_parts") == 1
    parts = stage_as_parquet(
        repair_conversations(turns)
        .withColumn("whole_sha256", when(is_single_part, sha2(lines, 256)))
        .withColumn("turns", when(~is_single_part & (size("turns") > 0), lines))
    )
    digests = sha256_of_parts(
        parts.filter("turns IS NOT NULL"), ["conv_id"], col("part"), col("turns"), "\n"
    )
    combined = parts.drop("turns").unionByName(
        digests.withColumnRenamed("sha256", "whole_sha256"), True
    )
    if conversations is not None:
        combined = combined.unionByName(conversations.select("conv_id"), True)
    audits = sort_array(
        collect_list(when(col("audit").isNotNull(), struct("part", "audit")))
    )
    return combined.groupBy("conv_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS),
        array_join(audits["audit"], "").alias("audit"),
        _coalesce_empty_digest(F.max("whole_sha256")).alias("repaired_sha256"),
    )


def _coalesce_empty_digest(digest: Column | str) -> Column:
    return coalesce(digest, sha2(lit(""), 256))
