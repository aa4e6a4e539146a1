"""All credentials in this file are invented for the test."""

import re

from chemledger.llm.secrets import find_secrets, secret_spans
from helpers import no_documents, odd_documents

KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def found(text, kind):
    return [text[a:b] for a, b, k in secret_spans(text) if k == kind]


def test_fixed_shapes():
    text = f'PassWord = "hunter22" token: ab api_key=x.y-z/1= {KEY} {KEY[:19]} {HEX} {HEX[:23]} ſecret=abcdef99'
    assert found(text, "assign") == ['PassWord = "hunter22', "api_key=x.y-z/1="]
    assert found(text, "access") == [KEY] and found(text, "hex") == [HEX]
    runs = [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    assert [(a, b) for a, b, k in secret_spans(text) if k == "hex"] == runs


def test_names_and_constants():
    code = 'BASE = "q9!vR2#kLm"\nfirst := BASE\ndbPwd = first\ncolour = "q9!vR2#kLn"\n"client_secret": "Zx81-kk20-PPq"\n'
    assert found(code, "named") == ["q9!vR2#kLm", "Zx81-kk20-PPq"]
    assert not found('passphrase = "your-passphrase-1"\nprimary: blue\npwd = "        "', "named")


def test_expressions_are_no_literals():
    code = ('pwd = request.form_value\npassphrase = os.environ["DB_PASSPHRASE_1"]\ndb_pass = load_2(x)\n'
            'pwd = "q9!vR2#kLm"\npwd = ask.user\ndb_pass = pwd\n')
    assert found(code, "named") == ["q9!vR2#kLm"]
    assert found("pwd: hunter.rex-2024", "named") == ["hunter.rex-2024"]
    assert found("1.db_pass: q9!vR2-kLm --app.pwd=q9!vR2-kLn", "named") == ["q9!vR2-kLm", "q9!vR2-kLn"]


def test_other_ways_to_write_literals():
    assert found('pwd = """q9!vR2#kLm"""\n', "named") == found("pwd = '''q9!vR2#kLm'''", "named") == ["q9!vR2#kLm"]
    assert found('pwd = "q9!v" + \'R2#\' +\n  "kLm"', "named") == ['q9!v" + \'R2#\' +\n  "kLm']
    assert found('<pwd>q9!vR2#kLm</pwd><colour>q9!vR2#kLm</colour>', "named") == ["q9!vR2#kLm"]
    assert found('<add key="db.pwd" value="q9!vR2#kLm"/>', "named") == ["q9!vR2#kLm"]
    for long in ('pwd = """' * 20_000, "<a>" * 50_000, 'a = "b" + ' * 20_000, "=" + "a." * 50_000):
        assert len(found(long, "named")) <= 1


def test_only_whole_placeholders_are_left_out():
    real = ["MyDogRex2024!", "test9!vR2#kLm", "changeling-77-Q", "Your2cats&1dog", "<3<3-Zx81-kk20"]
    assert found("\n".join(f'pwd = "{v}"' for v in real), "named") == real
    assert found('db_pass = "q9!vR2#kLm"', "named") == ["q9!vR2#kLm"]
    empty = ["your-passphrase-1", "my_secret_token_1", "change-me-in-production", "<your key 1>", "${DB_PASSWORD_1}",
             "%(db_password)s", "example.password", "changeme123", "test-api-key-" + "x" * 50_000]
    assert not found("\n".join(f'pwd = "{v}"' for v in empty), "named")


def test_odd_documents(spark):
    docs = odd_documents(spark, ["é" * 50_000 + " secret=abc123", 'a="' * 20_000])
    got = {r["doc_id"]: r["spans"] for r in find_secrets(docs).collect()}
    assert {i for i, spans in got.items() if spans} == {docs.count() - 2} and len(got) == docs.count()
    assert find_secrets(no_documents(spark)).count() == 0
