"""The memory of encoded text parts."""

from tessera.llm.vocabulary import PartIds


def test_a_full_memory_keeps_the_parts_in_use():
    encoded = []

    def encode(parts):
        encoded.extend(parts)
        return [[ord(letter) for letter in part] for part in parts]

    memory = PartIds(encode, most=3)
    for text in (["a", "bc", "", "de", "a"], ["bc", "f", "bc"], ["a", "bc"]):
        ids, offsets = memory([text])
        assert [*map(chr, ids)] == [*"".join(text)] and [*offsets] == [0, len(ids)]
    assert sorted(encoded) == ["", "a", "a", "bc", "de", "f"]
