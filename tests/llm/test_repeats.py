"""Repeated strings and near-duplicates against brute force, on small rows that include odd ones."""

import hashlib
import random

from logweave.llm.line_frequency import judge_documents
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.sentence_repeats import remove_repeated_sentences
from logweave.llm.suffix_repeats import repeat_digest

# All texts are made up for the tests.
WORDS = [f"word{i * 7919 % 1013}" for i in range(400)]
PASSAGE = " ".join(WORDS[:60]) + "."
TEXTS = [
    (3, "Opening words here. " + PASSAGE + " Closing words é here."), (1, PASSAGE), (2, "x" * 350), (9, PASSAGE + PASSAGE),
    (4, None), (5, ""), (6, " ".join(WORDS[100:200])), (7, " ".join(WORDS[100:199]) + " changed"), (8, "lone"), (None, PASSAGE),
    (6, " ".join(WORDS[100:200])), (10, " \n ")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def removed_by_search(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_a_search_of_all_strings(spark):
    got = repeat_digest(frame(spark, TEXTS)).collect()
    want = removed_by_search(list(dict.fromkeys(TEXTS)), 100)
    assert len(got) == len(TEXTS)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want
    assert repeat_digest(frame(spark, [])).count() == 0


def test_later_passages_lose_their_sentences(spark):
    got = {r.doc_id: r for r in remove_repeated_sentences(frame(spark, TEXTS)).collect()}
    assert got[1].n_removed == 0 and got[4].text == "" and got[2].n_removed == 0
    assert got[3].text == "Opening words here.  Closing words é here."
    assert got[None].text == ""


def test_repeated_passages_go_to_their_last_sentence(spark):
    passage = " ".join(WORDS[:30]) + ". " + " ".join(WORDS[30:40]) + "."
    rows = [(1, passage), (2, passage), (3, f"Before it. {passage} After it.")]
    got = {r.doc_id: r.text for r in remove_repeated_sentences(frame(spark, rows)).collect()}
    assert got == {1: passage, 2: "", 3: "Before it.  After it."}


def test_runs_have_several_sentences_in_any_script(spark):
    lone = " ".join(WORDS[:25]) + "."
    chinese = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(15)) + "。" + "".join(chr(0x5E00 + i * 41 % 4000) for i in range(12)) + "！"
    rows = [(1, f"One. {lone} Two."), (2, f"Three. {lone} Four."), (3, f"始。{chinese}"), (4, f"前文。{chinese}后文。"), (5, f"{lone} {lone}"), (6, f"{lone} {lone}")]
    got = {r.doc_id: r.text for r in remove_repeated_sentences(frame(spark, rows)).collect()}
    assert got == {**dict(rows), 4: "前文。后文。", 6: ""}


def test_groups_are_those_of_all_pairs(spark):
    got = near_duplicate_groups(frame(spark, TEXTS), 2).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got}
    assert len(got) == len(TEXTS)
    assert found[7] == (99, 6, False) and found[6] == (99, 6, True)
    assert found[9][1] == 1 and found[8] == (1, 8, True) and found[5] == (0, 5, True) and found[4] == (0, 4, True)
    assert found[None][2]


def test_links_within_a_family_of_related_texts_are_all_found(spark):
    draw, rows = random.Random(5), []
    for pair in range(250):
        # Pairs overlap by about 82 in 100, texts of different pairs by less than 80.
        places = draw.sample(range(1, 399, 2), 34)
        text = [f"base{i}" for i in range(400)]
        for i in places[:15]:
            text[i] = f"own{pair}x{i}"
        rows.append((2 * pair, " ".join(text)))
        for i in places[15:]:
            text[i] = f"other{pair}x{i}"
        rows.append((2 * pair + 1, " ".join(text)))
    sets = [set(zip(text.split(), text.split()[1:])) for _, text in rows]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    assert links == [(a, a + 1) for a in range(0, 500, 2)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, rows), 2).collect()}
    assert got == {i: i - i % 2 for i in range(500)}


def test_long_words_of_two_letters_differ(spark):
    # In such a pattern and its mirror image, the terms of polynomial hashes modulo 2**64 cancel out.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, [(1, word), (2, other), (3, word)]), 2).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
    lines = spark.createDataFrame([(1, f"{word}\n{other}\n{word}", "s")], "doc_id long, text string, source string")
    assert judge_documents(lines).first().n_dup_lines == 1


def test_texts_with_scattered_edits_stay_apart_by_default(spark):
    edited = [f"edit{i}" if i % 30 == 15 else w for i, w in enumerate(WORDS[:300])]
    rows = [(1, " ".join(WORDS[:300])), (2, " ".join(edited)), (3, " ".join(WORDS[:299])), (4, "two words"), (5, "two words")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert got == {1: (296, 1), 2: (296, 2), 3: (295, 1), 4: (1, 4), 5: (1, 4)}
    assert {r.component_id for r in near_duplicate_groups(frame(spark, rows[:3]), 2).collect()} == {1}
