"""Short credentials and those with other signs. All texts and credentials are made up."""

import numpy as np

from tenderflow.llm.secrets import find_secrets, mask_secrets


def test_values_of_credential_names_are_found_whatever_their_signs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        key = "".join(rng.choice(list("0123456789abcdef"), 40))
        rows.append((i, f'some words token = "{key}" andthenthelongword 1234567890123456'))
    rows += [
        (100, 'set password = "Tr0ub4dor&3" here'),
        (101, "my_very_long_access_token: x9!y8?z, then"),
        (102, '{"api_key": "a1 b2\\"c3", "author": "Jane Doe"}'),
        (103, "password=b4 and b4 again"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_secrets(docs)
    short = {(r.doc_id, r.value) for r in found.where("is_secret and doc_id >= 100").collect()}
    assert short == {(100, "Tr0ub4dor&3"), (101, "x9!y8?z"), (102, 'a1 b2\\"c3'), (103, "b4")}
    masked = {r.doc_id: r.text for r in mask_secrets(docs, found).where("doc_id >= 100").collect()}
    assert masked[100] == 'set password = "[secret]" here'
    assert masked[103] == "password=[secret] and b4 again"
