"""Row-by-row reference implementations of selected queries in pure Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import sha1, sha256

LICENSE_PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def encode_utf8(text: str | None) -> bytes:
    """Encode text as bytes so that splitting and lowercasing follow ASCII rules only."""
    return (text or "").encode()


def exact_duplicates(docs: list[dict]) -> Iterator[dict]:
    ids_by_digest = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda doc: (
            -len(doc["text"] or ""),
            doc["doc_id"] is None,
            doc["doc_id"] or 0,
        ),
    ):
        ids_by_digest[
            sha256(b"".join(encode_utf8(doc["text"]).split())).hexdigest()
        ].append(doc["doc_id"])
    for digest, ids in ids_by_digest.items():
        for rank, doc_id in enumerate(ids):
            yield {
                "doc_id": doc_id,
                "keep_id": ids[0],
                "group_size": len(ids),
                "kept": not rank,
                "text_sha256": digest,
            }


def archived_pages(pages: list[dict]) -> Iterator[dict]:
    id_by_payload = {}
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, -(page["page_id"] or 0))
    ):
        page_id = page["page_id"]
        payload = encode_utf8(page["html"])
        original_id = (
            id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 1000
            else page_id
        )
        record_type, refers_to = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        payload_fields = {
            "payload_bytes": len(payload),
            "payload_digest": sha1(payload).hexdigest(),
        }
        yield {
            "page_id": page_id,
            **payload_fields,
            "record_type": record_type,
            "refers_to": refers_to,
        }


def license_report(docs: list[dict]) -> Iterator[dict]:
    for doc in docs:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", encode_utf8(doc["text"]).lower())
        matches = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(b" ") + 1] == phrase.split()
        }
        match_stats = {
            "n_base": len(matches),
            "first_word": min(matches, default=None),
            "last_word": max(matches, default=None),
        }
        labels = ",".join(sorted(set(matches.values())))
        yield {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            **match_stats,
            "base_labels": labels,
        }


def quality_verdicts(docs: list[dict]) -> Iterator[dict]:
    for doc in docs:
        text = encode_utf8(doc["text"])
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        yield {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "word_chars": len(b"".join(words).decode()),
            "n_symbols": sum(map(text.count, b"#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
        }
