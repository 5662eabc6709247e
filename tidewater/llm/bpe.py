"""Byte-level BPE encoding and decoding with a rank file of a public tokenizer.

A text is cut by the tokenizer's split pattern, and each piece's bytes are merged pair by
pair, lowest rank first and leftmost among equals. A segment tree over the byte positions
holds the pair ranks, so that finding the next pair is immediate and a merge costs a few
logarithmic updates; a piece of a million letters is then no harder than as many short
ones. Short pieces that a worker meets for the first time are merged together, one merge
of each at a time, with the trees as rows of one array.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import TextFunction, map_texts

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000

#: Pieces merged together: at most so many, of up to 2 ** LOCKSTEP_WIDTH bytes each.
LOCKSTEP_PIECES, LOCKSTEP_WIDTH = 20_000, 6

#: Stands for a pair that is no token.
ABSENT = 1 << 62


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.

    Leaf ``i`` of the tree holds ``rank * n + i`` for the pair of tokens of which the
    first starts at byte ``i``, so the root is the leftmost pair of the lowest rank.
    """
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    size = 1 << (n - 1).bit_length()
    tree = [ABSENT] * (2 * size)
    after = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n))  # where the token that ends here starts
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(at: int, value: int) -> None:
        at += size
        tree[at] = value
        while at > 1:
            at >>= 1
            value = min(tree[2 * at], tree[2 * at + 1])
            if tree[at] == value:
                break
            tree[at] = value

    def rank_from(start: int) -> int:
        middle = after[start]
        rank = ranks.get(piece[start:after[middle]]) if middle < n else None
        return ABSENT if rank is None else rank * n + start

    while tree[1] != ABSENT:
        left = tree[1] % n
        right = after[left]
        end = after[right]
        after[left] = end
        before[end] = left
        put(right, ABSENT)
        put(left, rank_from(left))
        if left:
            put(before[left], rank_from(before[left]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceEncoder:
    """Packed ids of many short pieces at once, by the same merges as :func:`merge_bytes`."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair of tokens, ABSENT where the pair is no token."""
        if not len(self.pairs):
            return np.full(left.shape, ABSENT)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.merged[at], ABSENT)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """``pieces`` are not empty; the longest decides the width of the arrays."""
        count, size = len(pieces), 1 << (max(map(len, pieces)) - 1).bit_length()
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(count, size)
        places = np.arange(size)
        tokens = np.full((count, size + 1), -1)  # by the byte at which they start
        tokens[:, :size] = np.where(places < lengths[:, None], self.byte_ids[data], -1)
        after = np.tile(np.arange(1, size + 2), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))
        tree = np.full((count, 2 * size), ABSENT)

        def key(rank: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(rank == ABSENT, ABSENT, rank * size + place)

        tree[:, size:] = key(self.pair_ranks(tokens[:, :-1], tokens[:, 1:]), places)
        level = size
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(count, -1, 2).min(axis=2)
            level //= 2

        def put(rows: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
            at = place + size
            tree[rows, at] = value
            while at[0] > 1:
                at = at >> 1
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])

        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1 % tree.shape[1]] != ABSENT]):
            rank, left = np.divmod(tree[rows, 1], size)
            right = after[rows, left]
            end = after[rows, right]
            tokens[rows, left], tokens[rows, right] = rank, -1
            after[rows, left] = end
            before[rows, np.minimum(end, size)] = left
            put(rows, right, ABSENT)
            put(rows, left, key(self.pair_ranks(rank, tokens[rows, np.minimum(end, size)]), left))
            inner = left > 0
            if inner.any():
                at, left, rank = rows[inner], left[inner], rank[inner]
                first = before[at, left]
                put(at, first, key(self.pair_ranks(tokens[at, first], rank), first))
        kept = tokens[:, :size] >= 0
        packed, ends = tokens[:, :size][kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Callable[[list[str]], list[bytes]]:
    """Texts to packed ids; a worker keeps it, and what it remembers, between tasks."""
    ranks = parse_ranks(content)
    encoder, split = PieceEncoder(ranks), regex.compile(SPLIT_PATTERN).findall
    packed = {token.decode(): np.array([rank], "<u4").tobytes()
              for token, rank in ranks.items() if _is_text(token)}
    whole_tokens = packed.copy()

    def encode(texts: list[str]) -> list[bytes]:
        pieces = [split(text) for text in texts]
        new = {piece for found in pieces for piece in found if piece not in packed}
        if len(packed) + len(new) > REMEMBERED_PIECES:
            packed.clear()
            packed.update(whole_tokens)
            new = {piece for found in pieces for piece in found if piece not in packed}
        by_width: dict[int, list[str]] = {}
        for piece in new:
            by_width.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for width, same in by_width.items():
            if width <= LOCKSTEP_WIDTH:
                for i in range(0, len(same), LOCKSTEP_PIECES):
                    part = same[i:i + LOCKSTEP_PIECES]
                    packed.update(zip(part, encoder.encode([piece.encode() for piece in part])))
            else:
                packed.update((piece, np.array(merge_bytes(piece.encode(), ranks), "<u4").tobytes())
                              for piece in same)
        ids = [b"".join(map(packed.__getitem__, found)) for found in pieces]
        for width, same in by_width.items():
            if width > LOCKSTEP_WIDTH:
                for piece in same:
                    del packed[piece]
        return ids

    return encode


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(maxsize=2)
def _decoder(content: bytes) -> Callable[[bytes], bytes]:
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, rank_file: str, round_trip: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``: the token ids of each whole text.

    ``ids`` is binary, little-endian unsigned 32-bit integers one after another. With
    ``round_trip``, ``decoded`` holds the bytes that decoding the ids gives back. A NULL
    or empty text has no tokens; special tokens' names are ordinary text. Repeated rows
    are encoded each for itself. Other columns are ignored.

    ``rank_file`` is read where the job is submitted; its under 1 MB goes to every task.
    """
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> TextFunction:
        encode = _encoder(content.value)
        decode = _decoder(content.value) if round_trip else None

        def compute(texts: list[str]) -> dict[str, list]:
            ids = encode(texts)
            found = {"n_tokens": [len(x) // 4 for x in ids], "ids": ids}
            return found | ({"decoded": [decode(x) for x in ids]} if decode else {})

        return compute

    return map_texts(docs, "n_tokens long, ids binary" + ", decoded binary" * round_trip, start)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the token count and SHA-256 of the packed ids and of the decoded bytes."""
    return encode_documents(docs, rank_file, round_trip=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
