"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    question = prose(24, 1)
    passage = prose(72, 2)
    page = f"<p>{prose(200, 3)}</p>"
    # The PII, license notices and low-quality text are synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            prose(60 + seed, seed, lang)
            for seed in range(10, 22)
            for lang in ("en", "de")
        ),
        *(
            f"{prose(seed, seed)}\n{passage}\t{prose(30, -seed)}"
            for seed in range(30, 36)
        ),
        *[prose(300, 4)] * 8,
        *(
            f"{prose(300, 4)} {suffix}"
            for suffix in ("one", "two more", "and three more")
        ),
        f"{prose(20, 5)} {question.upper().replace(' ', ', ')} {prose(20, 6)}",
        f"{prose(6_000, 7)} {passage} {question}",
        "ha " * 120,
        "ha " * 50,
        "same line\n\n\nsame line\nsame line\r\n \n \n#1 <b> 50% a|b",
        "Mail a.b@example.org, +1 (555) 010-9999, 10.0.0.1 or 4111 1111 1111 1111 é x@y.zz",
        "MIT License; cc-BY cc by-nc. The GNU\n * General Public License, Apache licenses",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (7 * i - 20, text, ("en", "de")[i % 2]) for i, text in enumerate(texts)
        ],
        benchmark=enumerate(
            [question, question[:120], "Two words!", None, "..."], start=9
        ),
        pages=[
            (page_id, None, html)
            for page_id, html in enumerate(
                [*EDGE_CASE_TEXTS, *[page, "é" * 500, "x" * 999, None] * 4]
            )
        ],
    )


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """Provide the smallest sample corpus, then the edge-case corpus with hot-key splitting."""
    if request.param == "sample":
        return request.getfixturevalue("sample")("sf0.001").folder
    request.getfixturevalue("split_small_keys")
    return request.getfixturevalue("odd_corpus")
