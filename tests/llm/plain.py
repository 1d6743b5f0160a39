"""Naive reference implementations of the corpus operators. Each takes a text or a dict mapping ID to text."""

import hashlib
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean, median

import xxhash

from tests.plain import token_ids


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 5))
    repeated = {
        start + k
        for start, window in enumerate(windows(tokens, 5))
        if ngram_counts[window] > 1
        for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    }


def jensen_shannon(left, right):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    left, right = (
        [count / sum(counts) for count in counts] for counts in (left, right)
    )
    return (
        abs(
            entropy((p + q) / 2 for p, q in zip(left, right))
            - (entropy(left) + entropy(right)) / 2
        )
        ** 0.5
    )


def character_histogram(text):
    def get_bin_index(character):
        category = unicodedata.category(character)
        matches = [
            character in characters
            for characters in (" \t\n\x0b\x0c\r", "#*$%&|<>", "!")
        ]
        return [
            *matches,
            category == "Lu",
            *(category[0] in major for major in ("LM", *"NPS")),
            True,
        ].index(True)

    counts = [0] * 9
    for character, count in Counter(text).items():
        counts[get_bin_index(character)] += count
    return tuple(counts)


def quality_verdicts(docs):
    """Yield the distances and quality verdict of each document.

    ``docs`` are rows with an ID, text and language. There must be enough of them to fit a pooled reference profile.
    """
    normalized = {
        doc["doc_id"]: [
            word.strip(string.punctuation).lower() for word in words(doc["text"])
        ]
        for doc in docs
    }
    doc_freq = Counter(
        (doc["lang"], word)
        for doc in docs
        for word in set(normalized[doc["doc_id"]]) - {""}
    )
    frequent = sorted(
        (-count, word, lang) for (lang, word), count in doc_freq.items() if count >= 10
    )

    def build_profile(doc):
        tokens = normalized[doc["doc_id"]]
        common = [word for _, word, lang in frequent if lang == doc["lang"]][:32]
        counts = [tokens.count(word) for word in (*common, "")] if common else []
        return (
            doc["lang"],
            character_histogram(doc["text"]),
            (*counts, len(tokens) - sum(counts)),
        )

    def aggregate_histograms(histograms, agg_func):
        shares = [
            [int(count / sum(counts) * 10000 + 0.5) for count in counts]
            for counts in histograms
        ]
        return (
            [agg_func(column) for column in zip(*shares)]
            if len(shares) >= 10 and len(shares[0]) > 1
            else None
        )

    profiles = [build_profile(doc) for doc in docs]
    references = {}
    for lang in {"", *(doc["lang"] for doc in docs)}:
        eligible = {
            profile
            for profile in profiles
            if lang in ("", profile[0]) and sum(profile[2]) >= 30
        }
        char_median = aggregate_histograms([profile[1] for profile in eligible], median)
        inliers = [
            profile
            for profile in eligible
            if char_median and jensen_shannon(profile[1], char_median) <= 0.125
        ]
        references[lang] = [
            aggregate_histograms([profile[i] for profile in inliers], fmean)
            for i in (1, 2)
        ]
    for doc, (lang, *histograms) in zip(docs, profiles):
        shares = references[lang][0] or references[""][0], references[lang][1]
        row = {
            "doc_id": doc["doc_id"],
            "kept": not base_counts(doc["text"])["base_failed"],
        }
        for name, counts, reference, min_count, limit in zip(
            ("char", "word"), histograms, shares, (40, 30), (0.25, 0.3)
        ):
            distance = (
                jensen_shannon(counts, reference)
                if reference and sum(counts) >= min_count
                else None
            )
            row[f"{name}_distance"] = distance
            row["kept"] &= not distance or distance**2 <= limit**2 + 0.25 * len(
                counts
            ) / sum(histograms[1])
        yield row


def feistel_permutation(count, key):
    """Return the permuted position of each index in ``range(count)``.

    Hashes are chained to match Spark, which seeds the hash of each value with the previous result.
    """
    height = math.ceil(math.sqrt(count))
    width = math.ceil(count / height)

    def cycle_walk(cell):
        for round_number in range(1, 9):
            (row, column), digest = divmod(cell, width), 42
            for value, size in ((key, 8), (round_number, 4), (column, 8)):
                digest = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), digest)
            cell = column * height + (row + digest - (digest >> 63 << 64)) % height
        return cell if cell < count else cycle_walk(cell)

    return [cycle_walk(index) for index in range(count)]


def exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(words(text))].append(doc_id)
    for ids in groups.values():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        yield from (
            {
                "doc_id": i,
                "keep_id": keep_id,
                "group_size": len(ids),
                "kept": i == keep_id,
            }
            for i in ids
        )


def near_duplicates(texts, threshold_percent=80):
    shingles = {
        i: set(windows(words(text), min(5, len(words(text))))) - {()}
        for i, text in texts.items()
    }
    neighbors = defaultdict(set)
    for left, right in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                neighbors[left].add(right)
                neighbors[right].add(left)
    classes = {}
    for root in sorted(texts):
        frontier = {root} - classes.keys()
        while frontier:
            classes |= dict.fromkeys(frontier, root)
            frontier = set().union(*(neighbors[i] for i in frontier)) - classes.keys()
    return [
        {
            "doc_id": i,
            "class_id": classes[i],
            "n_links": len(neighbors[i]),
            "kept": classes[i] == i,
        }
        for i in texts
    ]


def deduplicate_words(texts, window_size=50):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [" ".join(window) for window in windows(tokens, window_size)]
        covered = {
            start + k
            for start, window in enumerate(ngrams)
            if window in seen
            for k in range(window_size)
        }
        deduplicated[doc_id] = [
            word for position, word in enumerate(tokens) if position not in covered
        ]
        seen.update(ngrams)
    return deduplicated


def pieces(text, capacity, end_id):
    ids = [*token_ids(text or ""), end_id]
    return [
        (max(0, end - capacity), ids[max(0, end - capacity) : end])
        for end in range(len(ids), 0, -capacity)
    ][::-1]


def base_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def source_audit(rows, min_documents=30, top_terms=50):
    """Yield ranked pairwise distances and overrepresented terms per source, given (lang, source, text) rows."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def compute_smoothed_shares(term_counts, vocab):
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab}

    for lang, sources in counts.items():
        vocab = [
            term for term, n_docs in doc_freq[lang].items() if n_docs >= min_documents
        ]
        p = {
            name: compute_smoothed_shares(term_counts, vocab)
            for name, term_counts in sources.items()
        }
        q = compute_smoothed_shares(sum(sources.values(), Counter()), vocab)
        for source, shares in p.items():
            pairs = [
                (-sum(abs(shares[term] - p[other][term]) for term in vocab), other)
                for other in p
                if other != source
            ]
            terms = [
                (q[term] - shares[term], term)
                for term in vocab
                if sources[source][term] and shares[term] > q[term]
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                for rank, (value, item) in enumerate(ranked, 1):
                    yield {
                        "lang": lang,
                        "source": source,
                        "part": part,
                        "item": item,
                        "value": -value,
                        "rank": rank,
                    }


def top_k(queries, candidates, k=10):
    """Yield the top ``k`` candidates per query by quantized dot product. Both inputs are dicts of ID to vector."""
    queries, candidates = (
        {key: [math.floor(1024 * x) for x in vector] for key, vector in side.items()}
        for side in (queries, candidates)
    )
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), key)
            for key, candidate in candidates.items()
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(pair for pair in scores if pair[1] != query_id)[:k], 1
        ):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


def letter_runs(text):
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def spelling_variants(occurrences, min_length=6, min_count=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    deletion_index = defaultdict(set)
    neighbors = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            deletion_index[position, word[:position] + word[position + 1 :]].add(word)
    for (_, deletion), group in deletion_index.items():
        for left, right in combinations(group | ({deletion} & counts.keys()), 2):
            neighbors[left].add(right)
            neighbors[right].add(left)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    forms = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield {
            "word": word,
            "form": form,
            "root": root,
            "n": n,
            "n_near": len(neighbors[word]),
            "form_n": counts.get(form),
        }
