"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

This is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each node's list of popped tokens
reduced to its length.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from matchlens.llm.batches import segment_sums, split_batches, split_words
from matchlens.llm.tables import broadcast_model, select_id_and_text

COUNT_SLICE_BYTES = 8 << 20
_WORD_START, _WORD_REST, _NO_LINK = 0, 1, -1


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_tokens(cls, tokens: Iterable[str], prefix: str = "##") -> "WordPieces":
        """Build a vocabulary from a token list in which ``prefix`` marks continuation pieces."""
        tokens = set(tokens) - {""}
        continuing = {
            token for token in tokens if token.startswith(prefix) and token != prefix
        }
        return cls(
            frozenset(tokens - continuing),
            frozenset(token.removeprefix(prefix) for token in continuing),
        )

    @classmethod
    def from_file(cls, path: str) -> "WordPieces":
        """Load a vocabulary from a file with one token per line, or from a SentencePiece ``.model``.

        SentencePiece marks word-initial pieces with U+2581. Its single-character pieces may also start a word.
        """
        if not path.endswith(".model"):
            return cls.from_tokens(Path(path).read_text(encoding="utf-8").split("\n"))
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        continuing = {piece for piece in pieces if "▁" not in piece}
        starting = {piece[1:] for piece in pieces if piece.rfind("▁") == 0} - {""}
        return cls(
            frozenset(starting | {piece for piece in continuing if len(piece) == 1}),
            frozenset(continuing),
        )


@dataclass(frozen=True)
class Automaton:
    """A vocabulary trie with failure links. When a node has no edge for the next character, greedy matching emits
    ``pops[node]`` pieces and moves to ``failure[node]``, so it never backtracks over the input.
    """

    edges: list[dict[str, int]]
    failure: list[int]
    pops: list[int]

    @classmethod
    def of(cls, vocab: WordPieces) -> "Automaton":
        """Build the trie, then compute its failure links breadth-first."""
        edges, terminal_nodes = [{}, {}], set()
        for root, pieces in (
            (_WORD_START, vocab.starting),
            (_WORD_REST, vocab.continuing),
        ):
            for piece in pieces:
                node = root
                for character in piece:
                    node = edges[node].setdefault(character, len(edges))
                    if node == len(edges):
                        edges.append({})
                terminal_nodes.add(node)

        failure = [_NO_LINK] * len(edges)
        pops = [0] * len(edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], pops[node] = _WORD_REST, 1
                    continue
                link, pop_count = failure[parent], pops[parent]
                while link != _NO_LINK and character not in edges[link]:
                    link, pop_count = failure[link], pop_count + pops[link]
                if link != _NO_LINK:
                    failure[node], pops[node] = edges[link][character], pop_count
        return cls(edges, failure, pops)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, n_pieces = failure[node], n_pieces + pops[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][character]
        while node != _WORD_REST:
            node, n_pieces = failure[node], n_pieces + pops[node]
            if node == _NO_LINK:
                return 0
        return n_pieces


def count_tokens(docs: DataFrame, vocab: WordPieces) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. Null and empty texts count as 0, null ids and duplicate rows are preserved, and other columns are ignored.
    """
    get_automaton = broadcast_model(docs.sparkSession, Automaton.of(vocab))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = get_automaton()
        for batch in split_batches(batches, max_bytes=COUNT_SLICE_BYTES):
            words = split_words(batch["text"])
            distinct_words = words.distinct.to_numpy(zero_copy_only=False)
            counts = np.fromiter(
                map(automaton.count, distinct_words), np.int32, len(distinct_words)
            )[words.codes]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_tokens": segment_sums(np.maximum(counts, 1), words.offsets),
                    "n_unknown": segment_sums(counts == 0, words.offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )
