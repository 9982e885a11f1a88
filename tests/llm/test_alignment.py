"""Token alignment against a plain version on whole texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from logdelta.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["the", "Wörter", "tokenization", "漢字", "x=1;", "I'll", "\n\n", "  ", "🙂", "aé", "1234567", "\t", "..."]
    long = " ".join(rng.choice(words) for _ in range(3000))
    return [None, "", " ", "a", " a  b ", "\n", "the ▁ mark", "</s> <s> <|endoftext|> <0x0A>", "naïve café", long, long[:2000] + "q" * 900 + long[2000:], "the the", "the"]


def _plain(texts):
    """Groups and links of each text, from whole texts and one loop over the tokens."""
    tokenizer, model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    of_bytes = {i: word for word, i in alignment.byte_vocabulary(BYTES).items()}

    def piece(i):
        shown = model.id_to_piece(i)
        return bytes([int(shown[3:5], 16)]) if model.is_byte(i) else shown.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        words = [[of_bytes[i] for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(w) != b" " + text.encode() for w in words):
            found.append((0, 0, "", Counter()))
            continue
        ends, spans = [], []
        for side in words:
            at, ends_of, spans_of = 0, [], []
            for word in side:
                spans_of.append(range(at, at + len(word)))
                at += len(word)
                ends_of.append(at)
            ends.append(ends_of)
            spans.append(spans_of)
        groups, group_of = defaultdict(lambda: ([], [])), sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side], strict=True):
                groups[next(e for e in group_of if e >= end)][side].append(str(i))
        owner = {byte: j for j, span in enumerate(spans[1]) for byte in span}
        links = Counter((a[i], b[j]) for i, span in enumerate(spans[0]) for j in {owner[byte] for byte in span})
        found.append((len(a), len(b), ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items())), links))
    return found


@pytest.mark.parametrize("size", [alignment.RANGE, 300])
def test_same_as_aligning_whole_texts(spark, monkeypatch, texts, size):
    monkeypatch.setattr(alignment, "RANGE", size)
    monkeypatch.setattr(alignment.ranges, "__defaults__", (size, 100))
    monkeypatch.setattr(alignment, "FAN", 3)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, row int")
    aligned = alignment.align(spark, table, BYTES, PIECES)
    rows = {r.doc_id: r for r in aligned.collect()}
    want = _plain(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        assert (rows[i].n_a, rows[i].n_b, rows[i].groups) == (n_a, n_b, groups)
        assert rows[i].n_groups == (groups.count(";") + 1 if groups else 0)
        assert dict(zip(zip(rows[i].link_a, rows[i].link_b, strict=True), rows[i].link_n, strict=True)) == links

    count = Counter(pair for *_, links in want for pair in links)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    doc = {r.row: r.doc_id for r in rows.values()}
    monkeypatch.setattr(alignment, "HOT_PAIRS", 20)
    got = {doc[r.row]: (r.n_links, r.n_best, r.count_sum) for r in alignment.link_strengths(spark, aligned).collect()}
    assert got == {
        i: (
            sum(links.values()), sum(n for p, n in links.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in links.items())
        )
        for i, (*_, links) in enumerate(want) if links
    }


def test_ranges_cover_a_text_and_joining_is_associative(texts):
    tokenizers = alignment.Tokenizers(alignment.byte_vocabulary(BYTES), open(PIECES, "rb").read())
    aligner, text = alignment.Aligner(tokenizers), texts[-3]
    parts = list(alignment.ranges(text, 200, 100))
    assert [p[0] for p in parts[1:]] == [p[1] for p in parts[:-1]] and parts[-1][1] == len(text.encode()) + 1
    assert len(parts) > 50 and max(len(p[3]) for p in parts) > 900
    pieces = []
    for low, high, at, part in parts:
        a, b = (t[(t[:, 2] > low) & (t[:, 2] <= high)] for t in tokenizers.tokens([(at, part)])[0])
        pieces.append(aligner.fragment(a, b, low == 0))
    assert any(len(f.head[0]) + len(f.tail[0]) for f in pieces)
    from_left = pieces[0]
    for f in pieces[1:]:
        from_left = aligner.join(from_left, f)
    from_right = pieces[-1]
    for f in reversed(pieces[:-1]):
        from_right = aligner.join(f, from_right)
    whole = aligner.closed(*tokenizers.tokens([(0, " " + text)])[0])
    assert from_left.groups == from_right.groups == whole.groups
    assert (from_left.links == whole.links).all() and (from_right.links == whole.links).all()


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(spark, empty, BYTES, PIECES)
    assert aligned.collect() == [] and alignment.link_strengths(spark, aligned).collect() == []
