"""Token counts under a unigram model, computed once per shared prefix.

The best segmentation of a prefix does not depend on what follows it. So the distinct
pre-tokens go into a trie, each node computes the best score of its prefix from
the nodes above it, and the node where a pre-token ends has its token count.
"""

from __future__ import annotations

import math
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from tidewater.llm.bpe import SPLIT_PATTERN, parse_ranks
from tidewater.llm.texts import TextFunction, map_texts

#: Trie nodes that a worker keeps before it starts afresh.
KEPT_NODES = 600_000


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities of tokens from their frequency ranks, by Zipf's law."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values())) if ranks else 0.0
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class PrefixTrie:
    """Best segmentations of all prefixes of the inserted byte strings.

    Nodes are numbers, 0 the empty prefix. A node has its best score and that
    segmentation's token count, the fewest among equal scores. Every single byte must be a
    token, so that each prefix has a segmentation.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}  # by node * 256 + byte
        self.best = [0.0]
        self.tokens = [0]

    def count(self, word: bytes) -> int:
        """Tokens in the best segmentation of ``word``."""
        children, best, tokens, score_of = self.children, self.best, self.tokens, self.scores.get
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            edge = node << 8 | byte
            node = children.get(edge, -1)
            if node < 0:
                highest, fewest = -math.inf, 0
                for start in range(max(0, end - self.longest), end):
                    score = score_of(word[start:end])
                    if score is not None:
                        above = path[start]
                        score += best[above]
                        if score > highest or score == highest and tokens[above] + 1 < fewest:
                            highest, fewest = score, tokens[above] + 1
                node = children[edge] = len(best)
                best.append(highest)
                tokens.append(fewest)
            path.append(node)
        return tokens[node]


class TerminalCounts(dict):
    """Token count by pre-token, from the trie when it is new."""

    def __init__(self, scores: dict[bytes, float]):
        super().__init__()
        self.trie = PrefixTrie(scores)

    def __missing__(self, piece: str) -> int:
        if len(self.trie.best) > KEPT_NODES:
            self.trie.clear()
            self.clear()
        self[piece] = count = self.trie.count(piece.encode())
        return count


@lru_cache(maxsize=2)
def _terminals(content: bytes) -> TerminalCounts:
    return TerminalCounts(zipf_scores(parse_ranks(content)))


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_pretokens`` and ``n_tokens`` of each whole text.

    Pre-tokens are the matches of the tokenizer's split pattern. A NULL or empty text
    counts 0. Repeated rows are counted each for itself; other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> TextFunction:
        terminals, split = _terminals(content.value), regex.compile(SPLIT_PATTERN).findall

        def compute(texts: list[str]) -> dict[str, list]:
            pieces = [split(text) for text in texts]
            return {"n_pretokens": list(map(len, pieces)),
                    "n_tokens": [sum(map(terminals.__getitem__, found)) for found in pieces]}

        return compute

    return map_texts(docs, "n_pretokens long, n_tokens long", start)
