"""Jobs over whole folders, on small made-up tables, against plain Python."""

import base64
import hashlib
import random
import re
from collections import Counter

import pytest

from panelrisk.llm import cleaning, secret_scan, urls, warc

PICK = random.Random(11)
SPACES = " \t\n\r\x0b\x0c"


def words(text):
    return re.findall(rf"[^{SPACES}]+", text or "")


# Invented credentials and noise, made up for this test.
PIECES = ["PassWord = ", "api_key:", "APIKEY='", "secret", "token=\"", "short", "hunter2hunter2", "AKIA", "ABCDEFGH12345678", "é", "ſecret=", "0123456789abcdef", "f" * 20,
          " ", " ", "\n", "\n\n", "\t", "\xa0", "\x1c", "|", "#", "word", "word", "two words here again\n", ".", "=", "passwd:=", "/+_-."]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", " \n", *("".join(PICK.choices(PIECES, k=PICK.randint(1, 200))) for _ in range(400))]
    texts += [" ".join(f"w{PICK.randrange(k)}" for _ in range(80)) for k in range(1, 60)]
    spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    hosts = ["http://Example.ORG", "https://www.example.org", "http://notexample.org", "http://a.com", "com", "ftp://x.net", "http://"]
    paths = ["", "/", "/es/a", "/en/1", "/en/12?q=://b", "?x=/es/", "/de/x#y", "/fr/", "#/fr/"]
    pages = [(i, h + p, PICK.choice([None, "", "<p>one</p>", "<p>zwei é</p>", f"<p>{i}</p>"])) for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    spark.createDataFrame([*pages, (900, None, None)], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def test_secrets(spark, folder):
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII, 2, 8),
             "access": ("AKIA[A-Z0-9]+", 0, 0, 16), "hex": ("[0-9a-f]+", 0, 0, 32)}
    found = Counter()
    texts = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = {r.doc_id: r for r in secret_scan.secret_spans(spark, folder).collect()}
    for doc_id, text in texts:
        spans = [(m.start(), place, kind, m.end()) for place, (kind, (pattern, flags, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        n = Counter(kind for _, _, kind, _ in spans)
        found += n
        row = got[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == (n["assign"], n["access"], n["hex"])
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
    assert min(found[k] for k in kinds) > 10


def test_quality_counts(spark, folder):
    got = {r.doc_id: r for r in cleaning.quality_rules(spark, folder).collect()}
    verdicts = Counter()
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").collect():
        all_words, lines, row = words(text), [x for x in (text or "").split("\n") if words(x)], got[doc_id]
        windows = [tuple(all_words[i:i + 3]) for i in range(len(all_words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        failed = len(all_words) < 50 or 100 * len(repeated) > 50 * len(all_words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(all_words), sum(map(len, all_words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)
        verdicts[failed] += 1
    assert min(verdicts.values()) > 10


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {payload: max(k for k, p in pages.items() if p == payload) for payload in pages.values()}
    wanted = {(k, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == k else ("revisit", last[p]))) for k, p in pages.items()}
    got = warc.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == wanted


def test_url_rules(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    got = {r.page_id: r for r in urls.url_verdicts(spark, folder).collect()}
    for page_id, url, _ in spark.read.parquet(f"{folder}/pages.parquet").collect():
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        row, rule = got[page_id], max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == rules.get(rule, row.verdict) and row.verdict in ("allow", "block")
