"""Surrogates are found for every identity, however few are free.  All names and secrets are made up for the tests."""

import re

from pyspark.sql import functions as F

from quayside.llm.surrogates import assign_surrogates, replace_personal_data


def replaced(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(rows, "k").orderBy("doc_id").collect()]


def test_masked_passwords_stay(spark):
    texts = ["password=******** and password=hunter22", "password=пароль"]
    first, second = replaced(spark, *texts)
    assert first.startswith("password=******** and password=") and "hunter22" not in first
    assert second.startswith("password=") and "пароль" not in second


def test_draws_end_when_every_short_secret_is_taken(spark):
    pins = spark.range(10_000).select(F.lit("secret").alias("kind"), F.lpad(F.col("id").cast("string"), 4, "0").alias("identity"))
    found = assign_surrogates(pins, "k")
    assert found.select("surrogate").distinct().count() == 10_000
    assert found.join(pins.select(F.col("identity").alias("surrogate")), "surrogate").isEmpty()


def test_draws_end_with_more_surnames_than_short_surrogates(spark):
    names = spark.range(100_000).select(F.lit("person").alias("kind"), F.concat(F.lit("male|latin|N"), F.col("id")).alias("identity"))
    assert assign_surrogates(names, "k").select("surrogate").distinct().count() == 100_000


def test_common_forms_of_secrets_are_found(spark):
    secrets = ["s3cr3tvalue", "abc123def456", "q1w2e3r4t5", "eyJhbGciOi.J9abc123xyz"]
    text = 'api_key="{}" then token: {} and password: {} with Authorization: Bearer {}'
    (hidden,) = replaced(spark, text.format(*secrets))
    assert not any(s in hidden for s in secrets) and hidden.startswith('api_key="') and " then token: " in hidden
    prose = "The secret: never give up. A token: something else, 12 of them."
    assert replaced(spark, prose) == [prose]


def test_one_person_keeps_one_surrogate(spark):
    first, second, third = replaced(
        spark,
        "Mr. John Smith met Mr. Smith. Dr. John Smith left; John Smith's car stayed. John Smithson did not.",
        "Dr. John Smith and Mr. Paul Smith and Frau Maria Smith",
        "John Smith without any title in this text, release 4.2.1.7",
    )
    given, surname = first.split()[1:3]
    assert given != "John" and surname != "Smith"
    assert first == f"Mr. {given} {surname} met Mr. {surname}. Dr. {given} {surname} left; {given} {surname}'s car stayed. John Smithson did not."
    words = second.split()
    assert words[:3] == ["Dr.", given, surname] and words[6] == words[10] == surname and len({given, words[5], words[9]}) == 3
    assert third == "John Smith without any title in this text, release 4.2.1.7"


def test_names_are_replaced_whole(spark):
    (text,) = replaced(spark, "Mr. McDonald's dog, Dr. O'Brien, Mrs. Anne-Marie Smith-Jones's cat")
    assert re.fullmatch(r"Mr\. \w+'s dog, Dr\. \w+, Mrs\. \w+ \w+'s cat", text)
    assert not re.search("Mc|Donald|Brien|Marie|Smith|Jones", text)


def test_accounts_network_addresses_and_plain_phone_numbers(spark):
    account, address, short, phone = "DE89 3704 0044 0532 0130 00", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567", "2075552084"
    one, two, three = replaced(
        spark,
        f"Pay to {account} now. Hosts {address} and {short}; phone: {phone}.",
        f"Pay to {account.replace(' ', '')} or (207) 555-2084",
        f"Order {phone}, std::abc and 12:30:45 stay.",
    )
    found = re.fullmatch(r"Pay to (DE\d\d(?: \d{4}){4} \d\d) now. Hosts ((?:[0-9a-f]{4}:){7}[0-9a-f]{4}) and ([0-9a-f]{4}::[0-9a-f]{3}:[0-9a-f]{4}:[0-9a-f]{4}); phone: (\d{10}).", one)
    assert found and not {account, address, short, phone} & set(found.groups())
    bare = found[1].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1
    assert two == f"Pay to {bare} or ({found[4][:3]}) {found[4][3:6]}-{found[4][6:]}"
    assert three == f"Order {phone}, std::abc and 12:30:45 stay."


def test_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([("password=hunter22", 1, 2, 3), (None, 4, 5, 6), ("", 7, 8, 9)], "text string, new int, text_id int, `row` int")
    out = replace_personal_data(rows, "k")
    assert out.columns == rows.columns
    assert sorted(r[1:] for r in out.collect()) == [(1, 2, 3), (4, 5, 6), (7, 8, 9)]


def test_tables_without_texts_stay_empty(spark):
    assert replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "k").isEmpty()
