"""Brute-force reference implementations of the LLM corpus operators."""

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tests.llm.corpora import Texts


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids(text: str | None) -> list[int]:
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


def find_secret_spans(text: str | None) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def near_duplicate_groups(texts: Texts, min_jaccard_pct: int) -> Iterator[dict]:
    shingles, component_ids = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_jaccard_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    for doc_id, root in component_ids.items():
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }


def deduplicated_substrings(texts: Texts, window_size: int) -> Iterator[dict]:
    words_by_doc = {doc_id: tuple(words_of(texts[doc_id])) for doc_id in sorted(texts)}
    seen = set()
    longest_repeats = _longest_repeat_lengths(words_by_doc, window_size)
    for doc_id, words in words_by_doc.items():
        removed_indices = set()
        for i in range(len(words) - window_size + 1):
            if words[i : i + window_size] in seen:
                removed_indices.update(range(i, i + window_size))
            seen.add(words[i : i + window_size])
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_indices),
            "kept_sha256": sha256(
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_indices
                )
            ),
            "longest_repeat": longest_repeats.get(doc_id, 0),
        }


def _longest_repeat_lengths(
    words_by_doc: dict[int, tuple], length: int
) -> dict[int, int]:
    ngram_hashes = {
        doc_id: [hash(words[i : i + length]) for i in range(len(words) - length + 1)]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(h for doc_hashes in ngram_hashes.values() for h in doc_hashes)
    docs_with_repeats = {
        doc_id: words_by_doc[doc_id]
        for doc_id in words_by_doc
        if any(counts[h] > 1 for h in ngram_hashes[doc_id])
    }
    return (
        dict.fromkeys(docs_with_repeats, length)
        | _longest_repeat_lengths(docs_with_repeats, 2 * length)
        if docs_with_repeats
        else {}
    )


@cache
def _load_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer
