"""Plain, slow versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rule_measures(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def jaccard_groups(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    """(doc_id, n_shingles, component_id) by comparing all pairs."""
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest: dict = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return [(doc_id, len(s), smallest.get(g)) for (doc_id, _), s, g in zip(rows, sets, group)]


def cut_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) by listing every stretch."""
    texts = [(text or "").encode() for _, text in rows]
    found = Counter(hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if found[hash(t[i : i + length])] > 1:
                gone[i : i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out.append((doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def dedup_lines(rows: list[tuple]) -> dict:
    """{doc_id: text} without later occurrences of three consecutive lines; ids are distinct."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        at = [i for i, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for a, b, c in zip(at, at[1:], at[2:]):
            window = (lines[a], lines[b], lines[c])
            if window in seen:
                gone.update(range(a, c + 1))
            seen.add(window)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def align_tokens(rows: list[tuple], byte_bpe: str, piece_model: str) -> list[tuple]:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) by comparing all pairs of tokens of a text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(byte_bpe)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    # The printable characters of byte-level BPE, in the order of their bytes.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    texts, pairs = [], Counter()
    for doc_id, text in rows:
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        spans = []
        for tokens in (a, b):
            end, found = 0, []
            for i, spelled in tokens:
                found.append((i, end, end + len(spelled)))
                end += len(spelled)
            spans.append(found)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans))
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        pairs.update(links)
        texts.append((doc_id, len(a), len(b), links, groups))
    highest: dict = defaultdict(int)
    for (_, j), n in pairs.items():
        highest[j] = max(highest[j], n)
    return [
        (
            doc_id, n_a, n_b, len(groups), len(links), sum(pairs[x] == highest[x[1]] for x in links), sum(pairs[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, links, groups in texts
    ]


def hard_negatives(rows: list[tuple], is_anchor, keep: tuple[int, int] = (5, 3)) -> list[tuple]:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) by scoring all pairs; ids are distinct."""
    finite = lambda v: v is not None and all(x is not None and abs(x) < float("inf") for x in v)
    rows = [(i, [int(256 * x // 1) for x in v], label) for i, v, label in rows if i is not None and label is not None and finite(v)]
    out = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][: keep[0]]:
            fits = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits[: keep[1]])]
    return out


def rule_verdicts(rows: list[tuple], cutoffs, rate: float = 0.05, confidence: float = 0.95) -> dict:
    """Which rows (id, stratum, junk, base_failed, quality) stay when each stratum takes its best admissible cutoff."""
    labelled = [r for r in rows if not r[3] and r[4] is not None]
    strata = {r[1] for r in labelled}
    best = {}
    for stratum in strata:
        good = [r[2] for r in labelled if r[1] == stratum and r[4] == 1]
        bad = [r[2] for r in labelled if r[1] == stratum and r[4] == 0]
        for cutoff in cutoffs:
            lost = sum(x > cutoff for x in good)
            tail = sum(math.comb(len(good), k) * rate**k * (1 - rate) ** (len(good) - k) for k in range(lost + 1))
            if good and tail <= (1 - confidence) / len(strata):
                gain = sum(x > cutoff for x in bad) / max(1, len(bad)) - lost / len(good)
                best[stratum] = max(best.get(stratum, (-math.inf, 0)), (gain, cutoff))
    return {i: not failed and (s not in best or junk <= best[s][1]) for i, s, junk, failed, _ in rows}
