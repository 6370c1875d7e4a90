"""Weakly supervised training of a line classifier from text-level labels.

If every line simply inherited its text's label, the model would never see a label transition and would
learn to classify each line by its neighbours. Two techniques prevent that. First, half of the training chains
are augmented by splicing in a few lines with the opposite label. Second, the line labels of a bad text are
latent: between fits, lines predicted to be good are relabelled, as long as the text stays mostly bad.
"""

import numpy as np

from journeykit.llm.batches import lengths_to_offsets, lengths_to_run_ids
from journeykit.llm.chain_crf import ChainCrf, fit_chain_crf
from journeykit.llm.line_features import FEATURES, LineFeatures

# Maximum lines per splice, and maximum fraction of a bad text's bytes that may be relabelled as good.
_MAX_SPLICE, _MAX_GOOD_SHARE = 3, 0.25

_FIRST_LINE = FEATURES.index("first_line")
_LAST_LINE = FEATURES.index("last_line")


def fit_line_model(
    lines: LineFeatures, is_good_text: np.ndarray, seed: int, max_iter: int = 2
) -> ChainCrf:
    """Fit the line model by hard expectation-maximisation. With no training lines, the model predicts 0.5."""
    is_good = is_good_text[lines.text]
    for _ in range(max_iter):
        model = fit_chain_crf(
            *build_spliced_chains(
                lines, is_good, is_good_text, np.random.default_rng(seed)
            )
        )
        p_good = model.marginals(lines.features, lines.features[:, _FIRST_LINE] > 0)
        relabelled = is_good_text[lines.text] | _select_good_lines(lines, p_good)
        if np.array_equal(relabelled, is_good):
            break
        is_good = relabelled
    return model


def build_spliced_chains(
    lines: LineFeatures,
    is_good: np.ndarray,
    is_good_text: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splice a run of opposite-label lines into half of the texts, and return features, chain starts and labels."""
    n_lines = np.bincount(lines.text, minlength=len(is_good_text))
    line_ids = [np.arange(len(is_good))]
    chain_ids = [lines.text]
    positions = [np.arange(len(is_good)) + 0.5]
    for label in (False, True):
        candidate_lines = np.flatnonzero(is_good == label)
        target_texts = np.flatnonzero((is_good_text != label) & (n_lines > 0))[::2]
        if len(candidate_lines):
            offsets = lengths_to_offsets(n_lines)[target_texts] + rng.integers(
                0, n_lines[target_texts], endpoint=True
            )
            splice_ids = lengths_to_run_ids(
                rng.integers(1, _MAX_SPLICE, len(target_texts), endpoint=True)
            )
            line_ids.append(rng.choice(candidate_lines, len(splice_ids)))
            chain_ids.append(target_texts[splice_ids])
            positions.append(offsets[splice_ids])

    line_ids, chain_ids, positions = map(
        np.concatenate, (line_ids, chain_ids, positions)
    )
    order = np.lexsort((positions, chain_ids))
    features = lines.features[line_ids[order]]
    chain_ids = chain_ids[order]
    starts = np.diff(chain_ids, prepend=-1) != 0
    features[:, _FIRST_LINE], features[:, _LAST_LINE] = starts, np.roll(starts, -1)
    return features, starts, is_good[line_ids[order]].astype(float)


def _select_good_lines(lines: LineFeatures, p_good: np.ndarray) -> np.ndarray:
    """Return a mask of lines predicted good, chosen by descending probability up to each text's byte limit."""
    order = np.lexsort((-p_good, lines.text))
    text_bytes = np.bincount(lines.text, lines.length).astype(np.int64)
    cumulative_bytes = np.empty(len(order), np.int64)
    cumulative_bytes[order] = (
        np.cumsum(lines.length[order]) - lengths_to_offsets(text_bytes)[lines.text]
    )
    return (p_good > 0.5) & (
        cumulative_bytes <= _MAX_GOOD_SHARE * text_bytes[lines.text]
    )
