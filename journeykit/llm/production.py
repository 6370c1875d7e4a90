"""Production operator settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.llm.chain_crf import ChainCrf
from journeykit.llm.columns import assign_fold, text_or_empty, words
from journeykit.llm.filter_audit import DuplicateFilter
from journeykit.llm.hard_negatives import MiningConfig, mine_hard_negatives
from journeykit.llm.mixing import MixtureConfig
from journeykit.llm.quality_model import fit_quality_model
from journeykit.llm.tokenizing import tokenize_in_pieces
from journeykit.llm.vectors import quantize
from journeykit.llm.vocabularies import vocabulary_path

# One fold of the labels is held out from training to evaluate accuracy.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
MIN_QUALITY = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096

# Documents have no domain column, so the domain is derived from the source. Unmapped sources default to web.
_DOMAIN_SOURCES = {
    "encyclopedia": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
MIXTURE_CONFIG = MixtureConfig(
    source_domains={
        source: domain
        for domain, sources in _DOMAIN_SOURCES.items()
        for source in sources
    },
    default_domain="web",
    domain_weights={"web": 50, "news": 20, "books": 15, "encyclopedia": 15},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    corpus_share=0.8,
    max_epochs=2,
)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> ChainCrf:
    """Train the quality model on the labels outside the held-out fold."""
    return fit_quality_model(
        docs, labels.filter(assign_fold(QUALITY_FOLDS) != QUALITY_HELD_OUT)
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, and add a CRC-32 of each piece's token ids."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_in_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def audited_filters() -> dict[str, Column | DuplicateFilter]:
    """Return the failure condition of each audited filter.

    A: too short. B: repetitive. C: excessive uppercase. D: spam symbols. E: duplicate of an earlier text.
    """
    text = text_or_empty()
    n_words = F.size(words(text)).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words(text))).cast("long") < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with three hard negatives, for every embedding whose id is divisible by 50."""
    vectors = embeddings.select(
        "vec_id", "label", quantize(F.col("embedding"), scale=256).alias("vector")
    )
    mining_config = MiningConfig(positives=5, negatives=3, low_pct=50, high_pct=95)
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, mining_config)
