"""Cross-entropy difference (Moore and Lewis, 2010): score how much closer a text is to a target than to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hourloom.llm.documents import valid_text
from hourloom.llm.kneser_ney import NgramEncoder, KneserNey, text_fold
from hourloom.llm.steps import brief_step, checkpoint_step
from hourloom.llm.tokens import Vocabulary

# Model ids 0 and 1 are the background models of the two folds. Target model ids start at this offset.
_TARGET_MODEL_OFFSET = 2


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, tokenizer_file: str, order: int = 2
) -> DataFrame:
    """Score each row of `docs` against the `text` of `target`, which may be a subset of `docs` or another corpus.

    The target model is trained on all of `target` and the background model on all of `docs`. They use the
    same n-gram order, smoothing and closed tokenizer vocabulary, so out-of-vocabulary handling favors neither.
    Each corpus is split into two folds, and a text is scored by the models trained on the opposite fold.

    Returns `doc_id`, `n_tokens` (including the end-of-text token), `target_entropy` and
    `background_entropy` in bits per token, and `score`, target minus background. Lower scores are closer
    to the target.

    A null text is scored as empty, using only the end-of-text token, and a null id stays null. Texts are
    never truncated. Duplicate rows are each counted and get the same score. An empty target gives a
    uniform target model; an empty corpus returns no rows. Other columns are ignored, regardless of name.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_file)
    encoder = NgramEncoder(
        order, vocabulary.size, "<u2" if vocabulary.size <= 1 << 16 else "<u4"
    )
    fold, ids = col("fold"), col("ids")

    def tokenize(corpus: DataFrame, *passthrough_cols: str) -> DataFrame:
        texts = corpus.select(
            *passthrough_cols, text_fold().alias("fold"), valid_text().alias("text")
        )
        return vocabulary.encode(texts, encoder.id_type)

    background = checkpoint_step(tokenize(docs, "doc_id"))
    # Tokenizing and counting in the same task would need two concurrent Python workers, and memory for both.
    with brief_step(
        tokenize(target).select((fold + _TARGET_MODEL_OFFSET).alias("model"), ids)
    ) as target_tokens:
        models = KneserNey(
            background.select(fold.alias("model"), ids).unionByName(target_tokens),
            encoder,
        )

    n_tokens = col("n_tokens")
    model_ids = {
        "target_bits": _TARGET_MODEL_OFFSET + 1 - fold,
        "background_bits": 1 - fold,
    }
    return models.score(
        background.withColumn("n_tokens", encoder.count(ids)), model_ids
    ).select(
        "doc_id",
        n_tokens,
        (col("target_bits") / n_tokens).alias("target_entropy"),
        (col("background_bits") / n_tokens).alias("background_entropy"),
        ((col("target_bits") - col("background_bits")) / n_tokens).alias("score"),
    )
