from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from matchlens.llm import jobs
from matchlens.llm.tables import read_table
from matchlens.llm.token_counts import Automaton, WordPieces, count_tokens
from matchlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, split_words
from tests.support import physical_plan

PIECES = st.frozensets(st.text("abé", min_size=1, max_size=5), max_size=14)


def greedy_count(word, pieces):
    start = count = 0
    while start < len(word):
        vocabulary = pieces.continuing if start else pieces.starting
        ends = [
            end
            for end in range(start + 1, min(len(word), start + 20) + 1)
            if word[start:end] in vocabulary
        ]
        if not ends:
            return 0
        start, count = ends[-1], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=12), min_size=5))
def test_automaton_counts_agree_with_greedy_matching(starting, continuing, words):
    pieces = WordPieces(starting | {"a"}, continuing | {"b"})
    assert list(map(Automaton.of(pieces).count, words)) == [
        greedy_count(word, pieces) for word in words
    ]


def test_failure_link_pops_multiple_pieces(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = Automaton.of(WordPieces.from_file(str(tmp_path / "vocab.txt")))
    assert [
        automaton.count(word) for word in ("abcdx", "abcdy", "abcdz", "abcd", "b")
    ] == [1, 3, 4, 0, 0]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    pieces = WordPieces.from_file(resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    rows = make_edge_case_rows()
    expected = []
    for doc_id, text in rows:
        counts = [greedy_count(word, pieces) for word in split_words(text)]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counts_df = count_tokens(documents(spark, rows), pieces)
    assert physical_plan(counts_df).count("Exchange") == physical_plan(
        documents(spark, rows)
    ).count("Exchange")
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
    assert count_tokens(documents(spark, []), pieces).count() == 0


def test_job_matches_wordpiece_tokenizer(spark, small_dir):
    pieces = WordPieces.from_file(resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    tokens = ["[UNK]", *pieces.starting, *(f" {piece}" for piece in pieces.continuing)]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    model = WordPiece(
        vocabulary,
        unk_token="[UNK]",
        continuing_subword_prefix=" ",
        max_input_chars_per_word=10**6,
    )
    texts = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = {
        doc_id: sum(len(model.tokenize(word)) for word in split_words(text))
        for doc_id, text in texts
    }
    assert (
        dict(
            jobs.word_piece_counts(spark, small_dir)
            .select("doc_id", "n_tokens")
            .collect()
        )
        == expected
    )
