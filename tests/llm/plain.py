"""Naive reference implementations of the corpus operators, used as test oracles."""

import hashlib
import math
import operator
import os
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def contamination(
    texts: list[str | None], items: list[tuple]
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, number of words covered by benchmark n-grams, and matching item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )

    ids_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        for ngram in (
            windows(tokenize(text), min(13, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, ids_by_ngram))
    for words in map(tokenize, texts):
        hits = [
            (pos, ngram)
            for length in lengths
            for pos, ngram in enumerate(windows(words, length))
            if ngram in ids_by_ngram
        ]
        covered = {pos + offset for pos, ngram in hits for offset in range(len(ngram))}
        matched_ids = {
            str(item_id)
            for _, ngram in hits
            for item_id in ids_by_ngram[ngram]
            if item_id is not None
        }
        results.append((len(words), len(covered), sorted(matched_ids)))
    return results


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWER))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Return the index pairs of all 64-bit values whose Hamming distance is at most `max_distance`."""
    pairs = combinations(range(len(values)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= max_distance
    ]


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_repeated_words(
    texts: list[str | None], length: int
) -> list[tuple[set[int], set[int]]]:
    """Return each text's word positions covered by duplicate n-grams, with and without first occurrences."""
    ngrams_by_text = [windows(split_on_whitespace(text), length) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    seen = set()
    results = []
    for ngrams in ngrams_by_text:
        repeated, previously_seen = set(), set()
        for pos, ngram in enumerate(ngrams):
            repeated.update(range(pos, pos + length) if counts[ngram] > 1 else ())
            previously_seen.update(range(pos, pos + length) if ngram in seen else ())
            seen.add(ngram)
        results.append((repeated, previously_seen))
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(
                n if i % 2 == 0 else n * 2 - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_repeat_words = len(find_repeated_words([text], 5)[0][0])
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads after best-fit bin packing of the lengths in input order."""
    loads = []
    for length in lengths:
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def lcs_length(a: list, b: list) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = (
                table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
            )
    return table[-1][-1]


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Return the length of the longest Lyndon word at each position, i.e. the distance to the next smaller suffix."""
    positions = range(len(symbols) + 1)
    return [
        next(end for end in positions[start + 1 :] if symbols[end:] < symbols[start:])
        - start
        for start in positions[:-1]
    ]


def find_periodic_runs(
    words: list, min_words: int = 6, min_periods: int = 4
) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of each periodic run by brute force, trying the smallest period first."""
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(map(operator.eq, words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_periods * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def run_report(words: list[str]) -> tuple:
    """Return the run count, highest-exponent run, digests of the runs and retained words, and word counts."""
    runs = find_periodic_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    retained_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(retained_text),
        len(words),
        len(dropped),
    )


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    turns_by_id = defaultdict(list)
    normalized = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        turns_by_id[conv_id].append((role, text))
    return dict(turns_by_id)


def trie_report(turns_by_id: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the trie node statistics for every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, words_saved = Counter(), Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            words_saved[node[:depth]] += (len(ids) - 1) * len(
                split_on_whitespace(node[-1][1] if node else "")
            )
    report = []
    for node, ids in ids_by_prefix.items():
        terminal_ids = [
            str(conv_id) for conv_id in ids if len(turns_by_id[conv_id]) == len(node)
        ]
        stats = (
            len(ids),
            len(children[node]),
            leaf_counts[node],
            words_saved[node],
            sha256(",".join(terminal_ids)),
            len(terminal_ids),
        )
        report.append(
            (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, *stats)
        )
    return sorted(report)


def lowercase_words(text: str | None) -> list[str]:
    return split_on_whitespace((text or "").translate(_ASCII_LOWER))


def unigram_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_text = (
        [counts[token] for token in [*lowercase_words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
        )
        for freqs in freqs_by_text
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def url_verdict(url: str | None, rules: tuple, blocklist: set[str]) -> tuple:
    """Return a simple URL's host, path, matching rule, verdict and most specific blocklist key."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.translate(_ASCII_LOWER), slash + rest
    domains = [host.split(".", n_splits)[-1] for n_splits in range(host.count(".") + 1)]
    key = next(
        (key for key in [host + (path or "/"), *domains] if key in blocklist), None
    )
    matches = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if domain in domains and path.startswith(prefix)
    ]
    rule, verdict = max(
        matches,
        key=lambda rule: len(rule[0]),
        default=(None, "block" if key else "allow"),
    )
    return host, path, rule, verdict, key


def remove_template_lines(
    pages: list[tuple[str, list[str]]], max_neighbors: int
) -> list[list[str]]:
    """Remove lines each page shares with its nearest neighbors by URL. All pages must use a consistent line order."""
    order = sorted(
        range(len(pages)), key=lambda page_idx: (pages[page_idx][0], str(page_idx))
    )
    retained_lines = {}
    for rank, page_idx in enumerate(order):
        (url, lines), neighbors_by_depth = pages[page_idx], defaultdict(list)
        for side in (order[:rank][::-1], order[rank + 1 :]):
            for other_url, other_lines in (
                pages[other_idx] for other_idx in side[:max_neighbors]
            ):
                prefix_depth = len(
                    os.path.commonprefix(
                        [url.split("/")[2:-1], other_url.split("/")[2:-1]]
                    )
                )
                if prefix_depth and not set(lines) <= set(other_lines):
                    neighbors_by_depth[prefix_depth].append(set(other_lines))
                    break
        template_lines = (
            set.intersection(*neighbors_by_depth[max(neighbors_by_depth)])
            if neighbors_by_depth
            else set()
        )
        retained_lines[page_idx] = [
            line for line in lines if line not in template_lines
        ]
    return [retained_lines[page_idx] for page_idx in range(len(pages))]
