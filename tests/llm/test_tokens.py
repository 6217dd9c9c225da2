"""Ids of texts equal the tokenizer's own."""

from array import array

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stellarlake.llm.tokens import Encoder, default_tokenizer, definition, encoder

OWN = Tokenizer.from_file(default_tokenizer())
PARTS = ["<|endoftext|>", "a", " b", "\n\n", " ", "  ", "\t", "é", "'s", "7", "<|", "."]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_ids_equal_the_tokenizers(text):
    ids = array("I", encoder(definition(default_tokenizer())).ids(text)).tolist()
    assert ids == [*OWN.encode(text, add_special_tokens=False).ids, 0]


def test_new_words_of_a_text_are_encoded_together():
    own, calls = Encoder(definition(default_tokenizer())), []

    def encode(text, **options):
        calls.append(text)
        return OWN.encode(text, **options)

    own.words.encode = encode
    text = "The first words\nand, in a new line, other words of the text"
    ids = array("I", own.ids(text)).tolist()
    assert ids == [*OWN.encode(text, add_special_tokens=False).ids, 0] and len(calls) == 2
    assert array("I", own.ids(text)).tolist() == ids and len(calls) == 3
