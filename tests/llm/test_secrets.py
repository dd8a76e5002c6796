"""Secret spans; all keys and passwords here are made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dutyroll.llm.secret_scan import find_secrets, name_score, redact, redact_documents, scan_documents


def plain_spans(text):
    """The spans that need no reading of assignments, by their definition."""
    found = [("assign", m) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
        r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted((kind, *m.span()) for kind, m in found)


PARTS = st.sampled_from(["password", "secret", "api_key", "apiKey", "TOKEN", "token", "=", ":", " ", '"', "'", "abc", "AKIA",
                         "ABCDEFGH12345678", "0123456789abcdef", "\n", "é", "ſecret", "x", "."])


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_plain_spans_match_their_definition(text):
    assert sorted((s.kind, s.start, s.end) for s in find_secrets(text) if s.kind != "literal") == plain_spans(text)


def test_constants_are_followed():
    text = 'DB = "hunter2xyz99"\nclient.password_value: other\nclient.password = DB'
    spans = [text[s.start:s.end] for s in find_secrets(text) if s.kind == "literal"]
    assert spans == ["hunter2xyz99"]
    assert not find_secrets('title = "hunter2xyz99"')


def test_references_are_followed():
    for use in ("PASSWORD=$X", "PASSWORD=${X}", 'export PASSWORD="${X}"', "Y=$X\nPASSWORD=$Y", "password = X"):
        for text in (f'X="hunter2xyz99"\n{use}', f'{use}\nX="hunter2xyz99"', f"X=$X\n{use}\nX=hunter2xyz99"):
            assert "hunter2xyz99" not in redact(text), text
    assert "hunter2xyz99" not in redact("PASSWORD=$X\nX=$Y\nY=$X\nX=hunter2xyz99")
    assert "hunter2xyz99" in redact("TITLE=$X\nX=hunter2xyz99")
    assert [s.kind for s in find_secrets("pwd = hunter2xyz99\nhunter2xyz99 = 1")] == ["literal"]


def test_source_code_stays_as_it_is():
    code = """auth_key = load_key_from_vault()
credentials = settings.vault2.credentials
private_key = keys[0]
self.auth_key = auth_key_of_user
authKey: https://vault.example.org/keys/v2
pwd = os.getcwd()
"""
    assert redact(code) == code
    # Literals beside it are found, whether quoted or not.
    for secret in ("auth_key = 'zT9qL0vX2mB7'", "authKey: zT9qL0vX2mB7", "credentials = https://me:zT9qL0vX2mB7@example.org"):
        assert "zT9qL0vX2mB7" not in redact(code + secret) and redact(code + secret).startswith(code)


def test_names():
    assert name_score("clientSecret") == name_score("DB_PASSWORD") == 1 and name_score("password_length") == 0


def test_documents(spark):
    rows = [(1, None), (2, ""), (3, "token = abcdef123"), (3, "token = abcdef123"), (4, "a" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_assign, r.n_hex) for r in scan_documents(docs).collect())
    assert found == [(1, 0, 0), (2, 0, 0), (3, 1, 0), (3, 1, 0), (4, 0, 1)]
    cleaned = [r.text for r in redact_documents(docs).orderBy("doc_id").collect()]
    assert cleaned == [None, "", "[SECRET]", "[SECRET]", "[SECRET]"] and redact("no secrets") == "no secrets"
    assert scan_documents(docs.limit(0)).count() == 0
