"""Secret scanning. All credentials are made up for the tests."""

import base64
import gzip
import random
import re
from urllib.parse import quote

from tremorcast.llm.secret_scan import direct_secrets, scan_secrets, secrets

PLAIN = {
    "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def _plain(text):
    good = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    spans = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if good[kind](m)]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def test_direct_secrets_equal_plain_patterns(spark):
    rng = random.Random(12)
    parts = [
        "password", "PassWd", "api_key", "apikey", "token", "ſecret", "toKen", "=", ": ", "'", '"', " ", "abcdef0123", "AKIA", "ABCDEF123456",
        "hunter2hunter2", "é", "\n", "ffffffffffffffff", "x.y-z/", "secret",
    ]
    texts = [None, "", "a" * 50_000, "token=" * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 16))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    for r in scan_secrets(docs).collect():
        direct = [(s["start"], s["kind"], s["end"]) for s in r["direct"]]
        assert direct == _plain(texts[r["doc_id"]] or "")
        assert set(direct) <= {(s["start"], s["kind"], s["end"]) for s in r["spans"]}
    assert scan_secrets(docs.limit(0)).count() == 0


def test_nested_encodings_are_unwrapped_and_traced_back():
    secret = "password = correct-horse-battery"
    layers = {
        "percent": quote(secret, safe=""),
        "twice": quote(quote(secret, safe=""), safe=""),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in secret),
        "base64": base64.b64encode(secret.encode()).decode(),
        "nested": base64.b64encode(base64.b64encode(quote(secret).encode())).decode(),
        "packed": base64.b64encode(gzip.compress(secret.encode())).decode(),
    }
    for name, hidden in layers.items():
        text = f"Grüße vor {hidden} danach"
        found = [s for s in secrets(text) if s[1] == "assign"]
        assert len(found) == 1, name
        start, _, end = found[0]
        assert text[start:end] in hidden and len(text[start:end]) > len(secret) / 2, name


def test_escapes_are_decoded_together_with_the_text_around_them():
    text = r'é {"token": "abCd\u002bEfgh12345678", "n": "50%25"}'
    start, end = text.index("token"), text.index('", "n"')
    assert secrets(text) == [(start, "assign", end)]
    twice = "password = abcd%252Befgh5678 and more"
    assert secrets(twice) == [(0, "assign", twice.index(" and"))]


def test_decoded_text_is_read_whatever_it_holds():
    secret = "password = correct-horse-battery"
    french = f"\ufeffVoilà\u00a0: le mot de passe\u200b\f\0 {secret} été"
    noise = random.Random(4).randbytes(300).hex(" ")
    wrap = lambda data, width=76: re.sub(f"(.{{{width}}})", r"\1\n", base64.b64encode(data).decode())
    layers = {
        "french": base64.b64encode(french.encode()).decode(),
        "latin-1": base64.b64encode(f"été {secret}".encode("latin-1")).decode(),
        "utf-16": base64.b64encode(french.encode("utf-16")).decode(),
        "packed twice": base64.b64encode(gzip.compress(gzip.compress(french.encode()))).decode(),
        "wrapped": wrap(f"{'x ' * 20}{secret}{' y' * 40}".encode()),
        "wrapped and packed": wrap(gzip.compress(f"{noise} {secret}".encode())),
        "wrapped in JSON": wrap(gzip.compress(f"{noise} {secret}".encode()), 64).replace("\n", "\\n"),
    }
    for name, hidden in layers.items():
        for text in (f"before\n{hidden}\nafter that", f"data: {hidden} after"):
            at = text.index(hidden)
            assert any(at <= start < end <= at + len(hidden) + 6 for start, kind, end in secrets(text) if kind == "assign"), name


def test_ordinary_text_has_no_secrets():
    assert secrets("100% of ordinary%20words, C:\\users\\x41 and internationalisation") == []
    assert direct_secrets("the secret: short") == []
