import re

import pytest

from tests.llm.rows import documents, odd_rows
from turnout.llm.surrogates import KEY_SETTING, Surrogates, luhn, replace_personal_data, session_key

# All personal data below is made up for the test.
TEXT = (
    "Write to ann.lee7@mail.example.org or ANN.LEE7@MAIL.EXAMPLE.ORG, call +1 (202) 555-0143 or +12025550143, "
    'host 203.0.113.9, card 4111 1111 1111 1111 or 4111111111111111, token = "0123456789abcdef0123", '
    "Frau Anna Meier wrote to Mr. Meier; version 1.2.3, order 1234567890123456."
)


@pytest.mark.parametrize("size", [2, 3, 97, 1000])
def test_permutation_moves_every_number(size):
    made = [Surrogates("k").permuted(i, size, b"t") for i in range(size)]
    assert sorted(made) == list(range(size)) and all(i != x for i, x in enumerate(made))


def test_same_value_same_surrogate_in_its_own_format():
    new, counts = Surrogates("k").rewritten(TEXT)
    assert counts == {"email": 2, "phone": 2, "ip": 1, "card": 2, "secret": 1, "person": 2}
    lower, upper = re.findall(r"[\w.]+@[\w.]+\w", new)
    assert lower.upper() == upper and lower != "ann.lee7@mail.example.org" and lower.endswith(".org")
    phone, bare = re.search(r"call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1\d{10}),", new).groups()
    assert re.sub(r"\D", "", phone) == bare[1:] != "12025550143"
    card, joined = re.search(r"card (4\d{3} \d{4} \d{4} \d{4}) or (\d{16})", new).groups()
    assert card.replace(" ", "") == joined and luhn(joined) and joined != "4111111111111111"
    surname = re.search(r"Frau [A-Z][a-z]{2}a ([A-Z][a-z]{4}) wrote to Mr\. ([A-Z][a-z]{4});", new).groups()
    assert surname[0] == surname[1] != "Meier"
    assert new.endswith("version 1.2.3, order 1234567890123456.")
    assert Surrogates("other").rewritten(TEXT)[0] != new


def test_different_values_stay_different():
    made = Surrogates("k")
    values = {
        "email": [f"{a}{b}@x{a}.example.com" for a in "abcdefgh" for b in range(40)],
        "card": [f"4{i:014d}" + next(d for d in "0123456789" if luhn(f"4{i:014d}{d}")) for i in range(300)],
        "phone": [f"+1 (202) 555-{i:04d}" for i in range(300)],
        "ip": [f"10.0.{i // 9}.{i % 9}" for i in range(300)],
    }
    for kind, originals in values.items():
        new = [made.replacement(kind, v) for v in originals]
        assert len(set(new)) == len(originals) and all(a != b for a, b in zip(new, originals, strict=True))


def test_whole_secrets_are_replaced():
    long = "".join(f"{i:x}Qz." for i in range(400))
    secrets = ["eyJhbGciOi.eyJzdWIiOjEyMzQ1.SflKxwRJSMeKKF2", "p@ss w0rd!x#9y", long]
    made = Surrogates("k")
    for value in secrets:
        new, counts = made.rewritten(f'token = "{value}", then more')
        assert counts == {"secret": 1} and new.startswith('token = "') and new.endswith('", then more')
        changed = new[9:-12]
        assert len(changed) == len(value)
        assert all(changed[i : i + 12] != value[i : i + 12] for i in range(len(value) - 11))
    new, counts = made.rewritten("password: hunter2, passwd='hunter2' and token: none")
    assert counts == {"secret": 2} and "hunter2" not in new and new.endswith("' and token: none")
    assert len(set(re.findall(r"[a-z]{6}\d", new))) == 1


@pytest.mark.parametrize(
    "phone", ["(202) 555-0143", "202-555-0143", "030 1234567", "0171/1234567", "(030) 1234567", "0049 30 1234567", "01 23 45 67 89", "030 12 34 56 78", "01711234567"]
)
def test_national_phone_numbers(phone):
    new, counts = Surrogates("k").rewritten(f"call {phone}, today")
    assert counts == {"phone": 1} and phone not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {phone}, today")


def test_other_numbers_stay():
    text = "on 01-02-2024 10:30 or 01.02.2024, 2024-01-02 10:30, 1 234 567, 0.1234567, 750 000 000 and 3.14159265"
    assert Surrogates("k").rewritten(text) == (text, {})


def test_later_mentions_of_a_name():
    text = "Mr. John Smith met Prof. Dr. Anna Meier-Lang. Later John Smith called; Smith's friend Anna and SMITH left. Johnson stayed."
    new, counts = Surrogates("k").rewritten(text)
    assert counts == {"person": 6}
    assert not re.search(r"John\b|Smith|SMITH|Anna|Meier|Lang", new) and new.endswith("Johnson stayed.")
    first, last = re.match(r"Mr\. (\w+) (\w+) met Prof\. Dr\. ", new).groups()
    assert f"Later {first} {last} called; {last}'s friend" in new and f"and {last.upper()} left" in new


def test_documents(spark):
    rows = [(1, TEXT), (2, "again ann.lee7@mail.example.org"), *odd_rows()]
    got = replace_personal_data(documents(spark, rows), "k").collect()
    texts = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows) and texts[2].split()[1] in texts[1]
    assert all(texts[i] == t for i, t in odd_rows())
    assert replace_personal_data(documents(spark, rows).limit(0), "k").count() == 0


def test_key_is_masked_where_settings_are_shown(spark):
    key = session_key(spark)
    assert session_key(spark) == key and len(key) >= 32
    assert key not in str(spark.sql(f"SET {KEY_SETTING}").collect())
