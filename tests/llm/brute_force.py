"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha1
from itertools import accumulate, combinations, pairwise
from math import floor, log
from os.path import commonprefix
from zlib import crc32

import numpy as np
import regex
from xxhash import xxh64_intdigest


def _ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def word_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    starts = range(max(1, len(words) - width + 1)) if words else []
    return [" ".join(words[start : start + width]) for start in starts]


def simhash(text):
    bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}"
        for shingle in word_shingles(text, 3)
    ]
    return sum(
        1 << 63 - i
        for i, column in enumerate(zip(*bits))
        if 2 * column.count("1") > len(bits)
    )


def _connected_components(values, are_linked):
    """Map each key to the smallest key in its connected component."""
    groups = {key: {key} for key in values}
    for left, right in combinations(values, 2):
        if groups[left] is not groups[right] and are_linked(
            values[left], values[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(group) for key, group in groups.items()}


def hamming_groups(fingerprints, max_distance):
    return _connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )


def jaccard_groups(docs, width, threshold_percent=80):
    """Map each document id to (shingle count, smallest id in its group, whether it is that id)."""

    def are_linked(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    shingle_sets = {doc_id: set(word_shingles(text, width)) for doc_id, text in docs}
    groups = _connected_components(shingle_sets, are_linked)
    return {
        key: (len(shingle_sets[key]), group, key == group)
        for key, group in groups.items()
    }


def bm25_rankings(docs, items, top_k):
    """Return (item id, rank, document id, score) rows by scoring every item-document pair."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _ascii_lower(text)
        )

    term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(tokenize(text)))
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    total_length = sum(counts.total() for _, counts in term_counts)

    def score(query_terms, counts):
        norm = 75 + 25 * counts.total() * len(term_counts) // total_length
        return sum(
            floor(1000 * log((2 * len(term_counts) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
            for term in query_terms
        )

    results = []
    for item_id, text in set(items):
        scores = [
            (doc_id, score(tokenize(text), counts)) for doc_id, counts in term_counts
        ]
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        results += [
            (item_id, rank, *pair)
            for rank, pair in enumerate(scores[:top_k], 1)
            if pair[1]
        ]
    return sorted(results, key=str)


_UNSPACED_SCRIPTS = r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_UNSPACED_CHAR_PATTERN = rf"[{_UNSPACED_SCRIPTS}\p{{Han}}\p{{Hiragana}}\p{{Katakana}}]"


def split_words(text):
    spaced = regex.sub(
        rf"(?!\p{{M}}){_UNSPACED_CHAR_PATTERN}\p{{M}}*",
        r" \g<0> ",
        (text or "").lower(),
    )
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", spaced)


def containment_scores(docs, items, threshold):
    """Return the fraction of each item's shingles in each document, if at least the threshold."""

    def shingles(sequence, width):
        return set(zip(*(sequence[offset:] for offset in range(width))))

    shingled_items = []
    for item_id, text in items:
        if words := split_words(text):
            unspaced_count = sum(
                bool(regex.match(f"[{_UNSPACED_SCRIPTS}]", word)) for word in words
            )
            width = min(len(words), 10 if 2 * unspaced_count > len(words) else 5)
            shingled_items.append((item_id, width, shingles(words, width)))
    scores = {}
    for doc_id, text in docs:
        words = split_words(text)
        doc_shingles = {
            width: shingles(words, width)
            for width in {entry[1] for entry in shingled_items}
        }
        for item_id, width, item_shingles in shingled_items:
            if (
                containment := len(item_shingles & doc_shingles[width])
                / len(item_shingles)
            ) >= threshold:
                scores[doc_id, item_id] = containment
    return scores


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    """Return (kind, start, end) for each email address, IP address, card and phone number."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


CANDIDATE_PATTERN = r"(?a)(?<![\w.@+/-])[A-Za-z_.+/-]*(?:[0-9]|@[.@+/-]*\w)(?:[.@+/-]*\w++|(?<=[0-9]) [0-9]++)*"


def _extract_mentions(text):
    """Yield (value, is_seed, cues) for each mention. Only email addresses are seeds."""

    def find_matches(pattern):
        previous_end = 0
        for match in re.finditer(pattern, text):
            preceding = split_words(text[previous_end : match.start()])[-2:]
            is_cue = preceding and regex.search(r"\p{L}", preceding[-1])
            yield *match.span(), match[0], (
                {preceding[-1], " ".join(preceding)} if is_cue else set()
            )
            previous_end = match.end()

    seeds = list(find_matches(_PII_RULES["email"][0]))
    yield from ((value, True, cues) for _, _, value, cues in seeds)
    for start, end, value, cues in find_matches(CANDIDATE_PATTERN):
        if not any(start < seed[1] and seed[0] < end for seed in seeds):
            yield value, False, cues


def bootstrap_identifiers(docs, iterations=3, threshold=0.5, min_support=3):
    """Return each trusted cue's (confidence, step) and each discovered mention's confidence."""
    mentions = [mention for _, text in docs for mention in _extract_mentions(text)]
    seeds = {value for value, is_seed, _ in mentions if is_seed}
    doc_words = [split_words(text) for _, text in docs]
    occurrences = Counter(
        cue for words in doc_words for cue in [*words, *map(" ".join, pairwise(words))]
    )
    contexts, trusted = defaultdict(list), {}
    for value, _, cues in mentions:
        contexts[value].append(cues)

    def max_cue_confidence(cues):
        return max((trusted[cue][0] for cue in cues if cue in trusted), default=0)

    def score_cue(cue):
        votes = {}
        for value, cue_sets in contexts.items():
            other_scores = [
                max_cue_confidence(cues) for cues in cue_sets if cue not in cues
            ]
            if len(other_scores) < len(cue_sets) and (
                value in seeds or any(other_scores)
            ):
                votes[value] = (len(cue_sets) - len(other_scores)) * (
                    value in seeds or np.mean(other_scores)
                )
        precision = min(1, sum(votes.values()) / occurrences[cue])
        return precision * len(votes) / (len(votes) + 1) * (len(votes) >= min_support)

    for step in range(1, iterations + 1):
        scores = {
            cue: score_cue(cue) for cue in set().union(*(cues for *_, cues in mentions))
        }
        trusted = {
            cue: (score, step) for cue, score in scores.items() if score >= threshold
        } | trusted

    def score_mention(value, cues):
        confidences = list(map(max_cue_confidence, contexts[value]))
        is_mostly_cued = 2 * np.count_nonzero(confidences) > len(confidences)
        return max(
            value in seeds,
            max_cue_confidence(cues),
            is_mostly_cued * np.mean(confidences),
        )

    scored = (
        (value, score_mention(value, cues))
        for value, is_seed, cues in mentions
        if not is_seed
    )
    return trusted, [mention for mention in scored if mention[1]]


def top_k_dot_products(queries, candidates, k):
    """Return (query id, rank, candidate id, score) rows, given dicts of vectors keyed by id."""
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def assert_packs_every_id_once(segments, ids_by_doc, capacity):
    """Assert that every token id is packed exactly once, and return the sequence lengths."""
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        ids, start = ids_by_doc[segment["doc_id"]], doc_offsets[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (start, len(ids))
        assert segment["ids_crc32"] == crc32(
            np.array(ids[start : start + segment["length"]], "<u4")
        )
        doc_offsets[segment["doc_id"]] += segment["length"]
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == sequence_lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def _remove_common_subsequence(lines, other_lines):
    @cache
    def unmatched_from(i, j):
        if i == len(lines) or j == len(other_lines):
            return lines[i:]
        if lines[i] == other_lines[j]:
            return unmatched_from(i + 1, j + 1)
        return min(
            [lines[i], *unmatched_from(i + 1, j)], unmatched_from(i, j + 1), key=len
        )

    return unmatched_from(0, 0)


def remove_boilerplate_lines(pages, are_duplicates):
    """Return each page's non-boilerplate lines, given a dict of lines keyed by (host, path)."""
    keys = sorted(pages)
    run_starts = (
        a[0] != b[0] or not are_duplicates(pages[a], pages[b])
        for a, b in pairwise(keys)
    )
    run_ids = dict(zip(keys, accumulate(run_starts, initial=0)))

    def get_content_lines(page):
        def proximity(other):
            distance = abs(keys.index(page) - keys.index(other))
            return len(commonprefix([page[1], other[1]])), other < page, -distance

        candidates = [
            other
            for other in keys
            if other[0] == page[0] and run_ids[other] != run_ids[page]
        ]
        neighbour_lines = pages[max(candidates, key=proximity)] if candidates else []
        return _remove_common_subsequence(pages[page], neighbour_lines)

    return list(map(get_content_lines, pages))


def _prior_weight(groups):
    """Estimate the prior concentration from the pairwise covariance within each group.

    Each group is a (values, expected mean) pair.
    """
    between_variance = total_variance = 0
    for values, expected in groups:
        if products := [
            (a - expected) * (b - expected) for a, b in combinations(values, 2)
        ]:
            weight = (len(values) - 1) / (len(values) + 20)
            between_variance += weight * np.mean(products)
            total_variance += weight * expected * (1 - expected)
    return total_variance / between_variance - 1


def site_scores(docs, labels):
    """Yield (host rate, path rate, score) for each document, given its text score."""

    def smoothed_mean(values, prior, weight):
        return (sum(values) + weight * prior) / (len(values) + weight)

    def odds(probability):
        return probability / (1 - probability)

    def site_values(site, exclude=None):
        others = (doc for doc in docs if doc is not exclude)
        members = (
            doc for doc in others if (doc["host"], doc["path"])[: len(site)] == site
        )
        return [labels.get(doc["doc_id"], doc["text_score"]) for doc in members]

    paths = {(doc["host"], doc["path"]) for doc in docs}
    corpus_rate = smoothed_mean(site_values(()), 0.5, 2)
    host_weight = _prior_weight(
        (site_values(host), corpus_rate) for host in {path[:1] for path in paths}
    )
    path_weight = _prior_weight(
        (
            site_values(path),
            smoothed_mean(site_values(path[:1]), corpus_rate, host_weight),
        )
        for path in paths
    )
    for doc in docs:
        host_rate = smoothed_mean(
            site_values((doc["host"],), doc), corpus_rate, host_weight
        )
        path_rate = smoothed_mean(
            site_values((doc["host"], doc["path"]), doc), host_rate, path_weight
        )
        posterior_odds = (
            odds(doc["text_score"])
            / odds(smoothed_mean(labels.values(), 0.5, 2))
            * odds(path_rate)
        )
        yield host_rate, path_rate, posterior_odds / (1 + posterior_odds)


def archived_pages(pages):
    """Map each page id to its payload size, digest, record type and revisit target."""
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    rows = {}
    for page_id, payload in payloads.items():
        last_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_target = (
            ("revisit", last_id)
            if len(payload) >= 1000 and last_id != page_id
            else ("response", None)
        )
        rows[page_id] = len(payload), sha1(payload).hexdigest(), *type_and_target
    return rows
