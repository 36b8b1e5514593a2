"""Personal data, secrets and licences against plain regular expressions."""

from __future__ import annotations

import random
import re

from cohortlens.llm.licenses import Template, find_licenses, license_matches, words_of
from cohortlens.llm.personal_data import BASE_KINDS, find_personal_data, personal_spans
from cohortlens.llm.secret_scan import BASE_RULES, find_secrets, trigram_query


def _personal_by_expression(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_personal_data_equals_expressions_on_random_texts():
    rng = random.Random(5)
    for alphabet in ("0123456789..--  +@@ab()é\n%", "012 -", "a@.b-", "1.+ 5()"):
        for _ in range(5000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
            assert [s for s in personal_spans(text) if s[0] in BASE_KINDS] == _personal_by_expression(text)


def test_personal_data_of_a_table(documents, no_documents):
    # Made-up addresses and numbers.
    docs = documents(
        ["é mail bo.b@mail.example.com, 10.0.0.1 and +1 (614) 555-6727.", "4111 1111 1111 1111 4111 1111 1111 1112",
         "IBAN: GB82 WEST 1234 5698 7654 32, SSN 123-45-6789, https://ann:pw@host.example/x", "@ 1.2.3 +12 3.4.5.600"]
    )
    found = find_personal_data(docs).collect()
    assert len(found) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in found:
        for s in row["spans"]:
            if row["doc_id"] is not None:
                assert texts[row["doc_id"]][s["start"] : s["end"]] == s["value"]
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found if r["doc_id"] is not None}
    assert kinds[0] == ["email", "ip", "phone"] and kinds[1] == [] and kinds[3] == []
    assert {"iban", "ssn", "login"} <= set(kinds[2])
    assert find_personal_data(no_documents).count() == 0


def _secrets_by_expression(text):
    found = []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], [r.kind for r in BASE_RULES].index(s[0])))


def test_secrets_equal_expressions(documents, no_documents):
    # Made-up credentials, joined at random with what may stand around them.
    rng = random.Random(7)
    parts = ["password", "Token", "API_key", "apikey", "=", ": ", '"', "abc", "secret=token: abcdefgh", "é🙂", " ",
             "AKIA" + "Q7" * 8, "AKIAAKIA", "0123456789abcdef" * 2, "abcdef012345", "-", "\n", "passwd='x.y/z_9'"]
    docs = documents(["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = find_secrets(docs, rules=BASE_RULES).collect()
    assert len(found) == docs.count()
    some = 0
    for row in found:
        if row["doc_id"] is not None:
            spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
            assert spans == _secrets_by_expression(texts[row["doc_id"]])
            some += len(spans)
    assert some > 100
    assert find_secrets(no_documents).count() == 0


def test_more_secret_kinds_and_queries(documents):
    # Made-up credentials.
    docs = documents(["x ghp_" + "aB3" * 12 + " y", "-----BEGIN RSA PRIVATE KEY-----", "xoxb-1234567890-ab"], odd=False)
    kinds = {r["doc_id"]: {s["kind"] for s in r["spans"]} for r in find_secrets(docs).collect()}
    assert kinds == {0: {"github"}, 1: {"private_key"}, 2: {"slack"}}
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("(?i:Token|key_?s) *=") == [
        [frozenset({"key", "ey_", "y_s"}), frozenset({"key", "eys"}), frozenset({"ken", "oke", "tok"})]
    ]


def test_private_keys_are_found_whole(documents):
    # Made-up keys: random characters between the usual lines.
    rng = random.Random(11)
    line = lambda n: "".join(rng.choices("ABCXYZabcxyz0189+/", k=n))
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join([*(line(64) for _ in range(25)), line(30) + "=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n"
    keys = [
        f"{first}\n{body}\n{last}",
        f"{first}\n{headers}{body}\n{last}",
        f"{first}\n{body}\n{last}".replace("\n", "\\n"),
        f"{first}\n{body}",
        f"{first}\n" + "\n".join(line(64) for _ in range(3)) + "\n" + line(11),
        f"{first}\n{line(200_000)}\n{last}",
        f"{first}\n" + "\n".join(line(64) for _ in range(20_000)),
        first,
    ]
    docs = documents([f"before {key}{after}" for key in keys for after in ("", "\nand more words.")], odd=False)
    found = {
        r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == "private_key"] for r in find_secrets(docs).collect()
    }
    assert found == {2 * i + j: [key] for i, key in enumerate(keys) for j in range(2)}


def test_license_phrases_equal_a_search_for_words(documents, no_documents):
    rng = random.Random(9)
    parts = ["mit", "MIT", "License", "apache", "general", "public", "license.", "licénse", "-", "\n", "the"]
    docs = documents([" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)])
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = find_licenses(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row["doc_id"] is None:
            continue
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        expected = sorted(
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert row["n_words"] == len(words)
        assert sorted((m["start"], m["label"]) for m in row["matches"] if m["phrase"]) == expected
        assert 0 <= row["score"] <= 1
    assert find_licenses(no_documents).count() == 0


def test_template_regions():
    template = Template("x", "copyright {3} all [and any] rights [are] reserved")
    end = lambda text: template.end(words_of(text.encode()), 0)
    assert end("Copyright 2020 A. Nother, all rights reserved.") == 7
    assert end("copyright all and any rights are reserved") == 7
    assert end("copyright all and rights reserved") is None
    assert end("copyright one two three four all rights reserved") is None
    assert end("copyright all rights") is None


def test_restricted_licenses_have_labels_of_their_own():
    labels = lambda text: {label for label, *_ in license_matches(words_of(text.encode()))}
    assert labels("Licensed under CC BY 4.0.") == {"cc-by"}
    assert labels("Licensed under CC BY-NC 4.0.") == {"cc-by-nc"}
    assert labels("Licensed under a CC BY-NC-SA license") == {"cc-by-nc-sa"}
    full = "Licensed under the Creative Commons Attribution{} 3.0 United States License"
    assert labels(full.format("")) == {"cc-by"}
    assert labels(full.format("-ShareAlike")) == {"cc-by-sa"}
    assert labels(full.format("-NonCommercial-NoDerivs")) == {"cc-by-nc-nd"}
    assert labels("Licensed under a Creative Commons Attribution (CC BY) license") == {"cc-by"}
    assert labels("All rights reserved.") == labels("Copyright 2020 A. Nother. All rights reserved.") == {"proprietary"}
