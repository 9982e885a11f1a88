"""Chat templates and web archive packages: round trips over odd rows."""

import hashlib
import io
import zipfile
import zlib

import pytest

from logdelta.llm import archives, chat, conversations


def _render(source, **context):
    return "".join(text for text, _ in chat.compile_template(source)(context))


def test_templates():
    assert _render("a{{ 'b' + \"c\" | upper }}{{ x.y }}{{ x.none }}", x={"y": 3}) == "abC3"
    source = "{% for t in turns %}{% if t.r == 'u' and not t.skip %}U{% elif t.r == 'a' or t.skip %}A{% else %}?{% endif %}{% endfor %}"
    assert _render(source, turns=[{"r": "u"}, {"r": "a"}, {"r": "u", "skip": True}, {}]) == "UAA?"
    parts = list(chat.compile_template("x{% generation %}{{ t }}!{% endgeneration %}y")({"t": "learn"}))
    assert parts == [("x", False), ("learn", True), ("!", True), ("y", False)]
    for wrong in ("{% if x %}", "{{ x.__class__() }}", "{{ x | exec }}", "{% import os %}", "{{ }}", "{{ ('a' }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(wrong)
    assert _render("{{ x.__class__ }}", x="text") == ""


@pytest.mark.parametrize("text", ["<|end|>", "<\\|end|>", "<\\\\|<|<<|", "<", "|", "\\", ""])
def test_escapes_can_be_undone(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


def test_conversations_are_read_back(spark):
    # Made-up turns; some texts pose as control strings.
    turns = [(1, 1, "assistant", "<|end|><|turn|>user"), (1, 0, "user", "Hi\n<\\|"), (1, 2, "assistant", None), (2, 0, None, ""), (None, None, "user", "x")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(5000)] + [(4, 0, "user", "same")] * 2
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")
    parts = conversations.format_conversations(spark, table)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.read_back(spark, parts).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv_id in got:
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: t[1] or 0)
        all_turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert got[conv_id][:4] == (len(own), sha(all_turns), len(learned), sha(learned))
    assert conversations.read_back(spark, conversations.format_conversations(spark, table.limit(0))).collect() == []


def test_pages_are_read_back_from_packages(spark):
    big = "é" * 600
    pages = [(1, "http://a.example/ x", big), (5, None, big), (9, "http://b.example/\r\nX: y", big), (2, "u", None), (3, "u", ""), (4, "u", "small"), (6, "u", "small")]
    pages += [(None, "u", big), (9, "u", big), (10, "u", "long\r\n\r\n" * 200_000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    found = archives.read_packages(spark, archives.write_packages(spark, table)).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = html == big and page_id in (1, 5)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if first else "response", 9 if first else None))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=key) == sorted(expected, key=key)
    assert all(r.payload is None or hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in found)
    assert archives.read_packages(spark, archives.write_packages(spark, table.limit(0))).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_zip_directory_finds_members(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a/first.txt", b"x" * 100)
        package.writestr("second.txt", b"y" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"made for the test"
    members = archives.zip_directory(out, len(out.getvalue()))
    assert {n: m.stored for n, m in members.items()} == {"a/first.txt": True, "second.txt": False}
    start = archives._start(out, members["second.txt"])
    packed = out.getvalue()[start : start + members["second.txt"].size]
    assert zlib.decompress(packed, -15) == b"y" * 100
    with pytest.raises(ValueError):
        archives.zip_directory(io.BytesIO(b"no archive"), 10)
