import os

import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from quiver.llm.wordpieces import WordPieces, encode_texts, model_path
from quiver.sources.collections import read_table
from tests.llm.rows import ODD, documents

MODEL = sentencepiece.SentencePieceProcessor(model_file=model_path())
with open(model_path(), "rb") as file:
    PIECES = WordPieces(file.read())


@given(st.text(alphabet=st.sampled_from(" ▁abAB\n\té日🎉</s>\x00"), max_size=40) | st.text(max_size=40))
def test_ids_equal_the_library(text):
    assert PIECES.encode(text) == MODEL.encode(text, add_eos=True)


def test_whole_tables_equal_the_library(spark, tables):
    for docs in (read_table(spark, tables, "documents"), documents(spark, [*ODD, "  a  b ", " ", "▁", "a </s> b"])):
        for row in encode_texts(docs, model_path(), ("text",)).select("row.text", "ids", "decoded").collect():
            ids = MODEL.encode(row["text"] or "", add_eos=True)
            assert row["ids"] == ids and row["decoded"] == MODEL.decode(ids)


def test_empty_table(spark):
    assert encode_texts(documents(spark, []), model_path(os.environ["TOKENIZER_DIR"])).count() == 0
