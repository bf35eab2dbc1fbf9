"""A small synthetic corpus covering a wide range of data quality issues. The texts are intentionally malformed."""

from tests.helpers import january_timestamp, build_letter_tables

HEADER = "UNITED STATES SECURITIES AND EXCHANGE COMMISSION\r\nWashington, D.C. 20549-4628\r\n"
COMMENTS = "We have reviewed your filing and have the following comments."
BIG_ID = 2**62


def build_edge_case_tables() -> dict[str, list[tuple]]:
    tables = build_letter_tables(
        [
            (
                "train",
                1,
                "RL",
                HEADER
                + "\n1. Please revise.\nRESPONSE : We've revised it.\n1. Again\n2.\u00a0Then",
            ),
            (
                "train",
                2,
                "RL",
                "Responses : the company's \"filings\" aren't late -- see Form 10-K for 2020...",
            ),
            (
                "train",
                3,
                "RL",
                "Responses : the company's \"filings\" aren't late -- see Form 10-K for 2020...",
            ),
            (
                "train",
                4,
                "CL",
                HEADER
                + COMMENTS
                + "\r01. First\r1. Second\n123. Not one\nBranch Chief",
            ),
            (
                "train",
                5,
                "CL",
                "Division of Corporation Finance\nThe financial statements, e.g. 3,000: relational.",
            ),
            ("train", 6, "UU", ""),
            ("train", 7, "UU", " \t\n\u2003\x1f"),
            ("train", 8, "UU", "Hello"),
            (
                "train",
                9,
                "rl ",
                "\ufeffCafé naïve ΛΟΓΟΣ İstanbul 報告 📎 ﬁling “ponies” hopping’s <page> &amp; a_b",
            ),
            (
                "train",
                10,
                "",
                "from taking any action or any person under a defense in any proceeding initiated by",
            ),
            (
                "train",
                11,
                None,
                "An unlabelled letter from the chief financial officer, the end.",
            ),
            ("train", 12, "LONG", "word " * 7000),
            ("train", 13, "RL", "many words\r\n" * 3181 + "last one"),
            ("train", 14, "CL", "x" * 9000 + "-y" * 4000 + " tail's."),
            ("train", 15, "AR", "over " * 8001),
            ("train", 16, "RL", None),
            (
                "train",
                17,
                'É, "quoted"\nlabel',
                "nul\x00inside and back\\slash; the 'quoted' words' end.",
            ),
            ("train", -18, "UU", "the and of ."),
            ("train", BIG_ID, "CL", COMMENTS + " The filings were filed."),
            (
                "test",
                1,
                "CL",
                HEADER + COMMENTS + "\n1. Please revise the financial statements.",
            ),
            ("test", 21, "RL", "Response : we revised the filing.\n2. Done\n2. Done"),
            ("test", 22, "UU", ""),
            ("test", 23, "ACAK", HEADER + "the desk or any person under it"),
            ("test", 24, None, HEADER + "nobody labelled the letter, 📎 📎"),
            ("test", 25, "LONG", "Its only train letter is too long."),
            ("test", 26, "RL", "DIVISION OF CORPORATION FINANCE"),
            ("test", 27, "UU", "unheard vocabulary entirely"),
            ("test", 28, "CL", "unheard vocabulary entirely"),
        ]
    )
    tables["train_set"] += [
        (1, "RL", "desk", "txt"),
        *[(30, "CL", None, None)] * 2,
        (31, "RL", ' odd, "desk"\n', ""),
        (32, "RL", "desk", "PDF"),
        (32, "CL", "desk", "PDF"),
        (33, None, "desk", "lonely"),
        (34, "UU", "desk", None),
        (34, "UU", "desk", ""),
    ]
    tables["test_set"] += [
        (35, "RL", "desk", None),
        (36, "CL", "annex", "htm"),
        (37, None, "annex", "doc"),
    ]
    letter_keys = [("train", pk_id) for pk_id in (30, 31, 32, 34)] + [
        ("test", pk_id) for pk_id in (35, 36, 37)
    ]
    tables["letter_files"] += [
        (pk_id, split, None, january_timestamp(10), f"{HEADER}the letter {pk_id}.")
        for split, pk_id in letter_keys
    ]
    tables["letter_files"] += [
        (40, "train", "stray", january_timestamp(10), ""),
        (1, "inbox", "blank", january_timestamp(10), None),
    ]
    duplicated_arrival = (
        1,
        50,
        "train",
        "RL",
        "desk",
        "txt",
        january_timestamp(11),
        january_timestamp(11, 5),
        "A new letter.\r\n1. Response : yes",
    )
    tables["letter_arrivals"] = [
        duplicated_arrival,
        (
            2,
            50,
            "train",
            None,
            None,
            None,
            january_timestamp(12),
            january_timestamp(13),
            "Its rewritten, unlabelled version",
        ),
        (
            3,
            2,
            "train",
            "CL",
            "desk",
            "txt",
            january_timestamp(10),
            january_timestamp(20),
            "As old as the stored file",
        ),
        (
            4,
            2,
            "train",
            "UU",
            "desk",
            "txt",
            january_timestamp(10),
            january_timestamp(11, 1),
            COMMENTS,
        ),
        (
            5,
            4,
            "train",
            "UU",
            "desk",
            "txt",
            january_timestamp(1, 23),
            january_timestamp(25),
            "Older than the stored file",
        ),
        (
            6,
            5,
            "train",
            "UU",
            "desk",
            "txt",
            january_timestamp(20),
            january_timestamp(20),
            None,
        ),
        (
            7,
            5,
            "Train",
            "UU",
            "desk",
            "txt",
            january_timestamp(20),
            january_timestamp(20),
            "Hello",
        ),
        (
            8,
            32,
            "train",
            "CL",
            "desk",
            "txt",
            january_timestamp(2),
            january_timestamp(2),
            "",
        ),
        (
            9,
            21,
            "test",
            "RL",
            "desk",
            "txt",
            january_timestamp(21),
            january_timestamp(21),
            "\r\n" * 34_999,
        ),
        (
            10,
            51,
            "test",
            "RL",
            "desk",
            "txt",
            january_timestamp(21),
            january_timestamp(21),
            "ab " * 11_667,
        ),
        duplicated_arrival,
    ]
    values = [
        "3",
        "007",
        "3.0",
        "0,87",
        "0.87",
        " 4",
        "4\n",
        "",
        None,
        "1234567890",
        "True",
        "TRUE",
        "False",
        "٣",
    ]
    tables["stored_features"] = [
        (pk_id, "train", version, feature, value)
        for pk_id, value in enumerate(values, 1)
        for version, feature in [
            ("v2", "page_count"),
            ("v1", "scan_quality"),
            ("v2", "hand_signed"),
        ]
    ] + [(21, "test", "v1", "page_count", "9"), (99, "test", "v2", "page_count", "1")]
    english_stop_words = ["the", "and", "of", "we", "it", "the", "n't", "or", "word"]
    tables["stop_words"] = [(word, "english") for word in english_stop_words] + [
        ("letter", "spanish")
    ]
    tables["flag_phrases"] = [
        ("foreign", "CAFÉ"),
        ("foreign", "café"),
        ("foreign", "報告"),
        ("signs", "..."),
        ("signs", "[a-z]+"),
        ("signs", "k\\s"),
        ("wrapped", "commission\nwashington"),
        ("unfinished", ""),
        ("unfinished", None),
    ]
    tables["embeddings"] = [
        (1, [1.0, 0.0, 0.0], 0),
        (2, [3.0, 1.0, 0.0], None),
        (3, [3.0, 1.0, 0.0], 1),
        (4, [0.0, 5.0, 1.0], 1),
        (5, None, 0),
        (6, [], 0),
        (7, [1.0, None, 2.0], 0),
        (8, [1.0, float("nan"), 2.0], 0),
        (9, [1.0, float("-inf"), 2.0], 0),
        (10, [1.0, 2.0], 0),
    ]
    return tables
