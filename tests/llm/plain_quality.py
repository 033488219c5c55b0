"""Reference quality filter for a single language, using Counters as histograms. Handles only exact duplicates."""

import math
import re
from collections import Counter

from ebbwatch.llm.quality import (
    CHARACTERS_PER_WORD,
    PROSE_CLASS_FREQUENCIES,
    QualityThresholds,
)
from ebbwatch.llm.text_profiles import CHARACTER_CLASSES, _get_char_class
from tests.llm.plain import lowercase_words, quality_counts

RULES = QualityThresholds()


def _js_distance(counts: Counter, reference: Counter) -> float:
    divergence = 0.0
    for key in counts | reference:
        probs = counts[key] / counts.total(), reference[key] / reference.total()
        divergence += sum(p * math.log2(2 * p / sum(probs)) for p in probs if p) / 2
    return math.sqrt(divergence)


def _judged(
    counts: Counter, reference: Counter, max_distance: float, min_count: int
) -> tuple[float | None, bool]:
    if counts.total() < min_count:
        return None, False
    distance = _js_distance(counts, reference)
    dof = len(reference) - 1
    sampling_noise = (dof + 4 * math.sqrt(2 * dof)) / (8 * math.log(2) * counts.total())
    return distance, distance**2 > max_distance**2 + sampling_noise


def _histograms(texts: list[str]) -> tuple[Counter, Counter]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(lowercase_words(" ".join(texts)))
    )
    return Counter(
        CHARACTER_CLASSES[_get_char_class(character)] for character in "".join(texts)
    ), Counter(words)


def _compare_to_trusted(texts: list[str], trusted: list[str]) -> dict[str, tuple]:
    """Map each text to its character and word distances from the trusted texts, and whether either is an outlier."""
    (all_classes, all_words), (ref_classes, ref_words) = _histograms(
        texts
    ), _histograms(trusted)
    script_counts = Counter(
        {
            name: all_classes[name] + 1
            for name in CHARACTER_CLASSES
            if name not in PROSE_CLASS_FREQUENCIES
        }
    )
    prior_chars = CHARACTERS_PER_WORD * RULES.prior_words
    script_share = 1 - sum(PROSE_CLASS_FREQUENCIES.values())
    for name in CHARACTER_CLASSES:
        ref_classes[name] += prior_chars * PROSE_CLASS_FREQUENCIES.get(
            name, script_share * script_counts[name] / script_counts.total()
        )
    max_distance = math.hypot(
        RULES.max_character_distance,
        RULES.prior_distance * prior_chars / ref_classes.total(),
    )

    freqs = {
        word: min(
            hist[word] / (hist.total() + RULES.prior_words)
            for hist in (ref_words, all_words)
        )
        for word in ref_words
    }
    common_words = sorted(
        (word for word in ref_words if freqs[word] >= RULES.common_share),
        key=lambda w: (-freqs[w], w),
    )
    bins = {word: rank.bit_length() for rank, word in enumerate(common_words, 1)}
    ref_bins = Counter(map(bins.get, ref_words.elements()))
    results = {}
    for text in texts:
        doc_classes, doc_words = _histograms([text])
        doc_bins = Counter(map(bins.get, doc_words.elements()))
        char_result = _judged(
            doc_classes, ref_classes, max_distance, RULES.min_judged_characters
        )
        word_result = _judged(
            doc_bins, ref_bins, RULES.max_word_distance, RULES.min_judged_words
        )
        results[text] = char_result[0], word_result[0], char_result[1] or word_result[1]
    return results


def quality_verdicts(texts: list[str | None]) -> list[tuple]:
    """Return (keep, character distance, word distance) for each text."""
    texts = [text or "" for text in texts]
    counts = {text: quality_counts(text) for text in texts}
    passing = [
        text
        for text, stats in counts.items()
        if stats["n_words"] >= 10 and 5 * stats["n_repeat_words"] <= stats["n_words"]
    ]
    first_pass = _compare_to_trusted(texts, passing)
    second_pass = _compare_to_trusted(
        texts, [text for text in passing if not first_pass[text][2]]
    )
    return [
        (text in passing and not second_pass[text][2], *second_pass[text][:2])
        for text in texts
    ]
