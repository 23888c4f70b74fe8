"""Edge-case rows for the jobs' rules. All tickets, chats and corrupted texts are synthetic test data."""

import json
from datetime import datetime, timedelta

from tests.support import axis_vector

BIG_ID = 2**40
NOON_TIMESTAMP = datetime(2024, 3, 10, 12)

DESCRIPTIONS = [
    None,
    "",
    " \t\r\n\xa0\N{EM SPACE}",
    "None",
    "nan",
    "URGENT: add rice, add oats now; the address is unchanged",
    "\xa0URGENT: add rice, add oats now; the address is unchanged\r\n",
    "Today we need rice\n  To: desk\nFrom someone\rTo: kept",
    "On Monday Ann wrote: twice On Friday Bob wrote: once\nOn no match",
    "YSOLDE QUENDERBYdirector | ysolde quenderby Director *P. 202-555-0100 x Fernwhistle Food Depot, Dock 5\nbye",
    'Hi! need <b\n>rice</b>! {code} "quoted! text" [note\n] thanks! www.x.test/a?b https:// ok',
    "202-555-0100 202-555-0101,é202-555-0102 \U0001d400202-555-0103 202-555-0104_",
    "abcdefghijklmno abcdefghijklmnop a \U0001d400bc \U0001d400add x_y 3rd crème CAFÉ purée",
    "Surely late. Second sentence.",
    "Ticket: nothing before it",
    "a Summary: b Ticket: c Summary: d",
    'comma, "quote" back\\slash \\" and\r\nbreak',
    "Really?! Yes?",
    "the of and",
    " ".join(f"word{index % 7} help" for index in range(400)),
]
CATEGORIES = ["Catalogue", None, "", "Unknown", "Uncategorized", "None", "catalogue "]

PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '"text"',
    "{}",
    '{"Description": "cut',
    '{"Description": "a"} trailing',
    '{"Description": "a",}',
    "{'Description': 'a'}",
    '{"Description": Infinity}',
    '{"Description": NaN, "Comment": "kept"}',
    '{"Description": 5, "description": "wrong case"}',
    '{"Description": {"Description": "nested"}}',
    '{"Description": "first", "Comment": "x", "Comment.1": "y", "Description": "last", "Comment": "z"}',
    json.dumps(
        {
            "Description": " \xa0",
            "Custom field (Cause of issue)": " é ",
            "Custom field (Request Category)": [],
        }
    ),
    json.dumps(
        {
            "Comment.2": " b\n",
            "Comment.10": "",
            "comment": "no",
            "Last Comment": 5,
            "Description": "NaN",
        }
    ),
]

TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00",
    "\xa02024-02-29T23:59:59\n",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-1-1 10:00:00",
    "2024-01-01 10:00:00Z",
    "2024-01-01",
    "3/7/2024 9:05",
    "13/7/2024 9:05",
    "999999999999",
    "1710037800999",
    "17100378009990",
    "45210.375",
    None,
]

SUBTOPIC_REPLIES = [
    None,
    '{"id": 1, "subtopics": ["a b"]} done',
    '\xa0{"id": null, "subtopics": [" a ", ""]}\n',
    '{"subtopics": ["no id"]}',
    '{"id": 1, "subtopics": ["a", "b", "c", "d", "e", "f"]}',
    '{"id": NaN, "subtopics": ["a"]}',
    '{"id": 1, "subtopics": 5, "subtopics": ["last wins"]}',
    '{"id": 1, "subtopics": [["a"]]}',
    '["id", "subtopics"]',
    "null",
]

FIELD_REPLIES = [
    "} backwards {",
    '{"fields": {"A": "User"}}',
    'ok {"fields": {"A": "user" "B": "system"\n"C": "user"}} bye',
    '{"x": 1}',
    '{"fields": null}',
    '{"fields": ["user"]}',
    '{"fields": {"A": "user", "B": "user", "A": "system", "C": 1, "C": "system"}}',
    '{"fields": {"A": ""}}',
    '{"fields": {}} {"fields": {}}',
]

CHAT_REPLIES = [
    '{"response": "use {id}", "solved": true}',
    '{"response": 5, "solved": "true"}',
    '{"solved": false, "solved": true, "response": "a", "response": "b"}',
    '} {"Solved": true}',
    "{ no end",
    '{"solved": 1}',
    None,
]
MESSAGES = [
    "urgent WB12345678 and 012 cases",
    "ST-1234 2024-01-02",
    " Hello\xa0",
    None,
    "\t",
    "hello",
    "3 cases now",
]
MESSAGE_VECTORS = [
    axis_vector(0),
    axis_vector(1, length=3),
    None,
    axis_vector(0, length=0),
    axis_vector(2),
    axis_vector(0, length=-1),
]
HISTORIES = [
    None,
    [],
    [
        None,
        {"speaker": None, "message": "lost"},
        {"speaker": "USER", "message": " HELLO "},
    ],
    [{"speaker": "user", "message": None}, {"speaker": "User", "message": "second"}],
    [{"speaker": " user", "message": "padded speaker"}],
]


def _cycle_value(values: list, index: int) -> object:
    return values[index % len(values)]


def _make_ticket(index: int) -> dict:
    return {
        "ticket_id": BIG_ID + 3 * index,
        "created": _cycle_value(
            [NOON_TIMESTAMP, None, datetime(2024, 3, 10, 2, 30, 0, 123456)], index
        ),
        "description": _cycle_value(DESCRIPTIONS, index),
        "cause": _cycle_value(["Carrier", "", None], index // 2),
        "category": _cycle_value(CATEGORIES, index),
    }


def _make_request(index: int) -> dict:
    return {
        "request_id": BIG_ID + index,
        "conv_id": BIG_ID + index % 2,
        "turn": _cycle_value([1, 2, 5, 3, 5, 9000, 9001, 20000], index // 2)
        + 20000 * (index // 16),
        "sent_at": NOON_TIMESTAMP
        + timedelta(minutes=30 * (index // 4), microseconds=index // 12),
        "message": _cycle_value(MESSAGES, index),
        "history": _cycle_value(HISTORIES, index),
        "reply": _cycle_value(CHAT_REPLIES, index // 3),
        "embedding": _cycle_value(MESSAGE_VECTORS, index // 2),
    }


def _make_replies(
    task: str, texts: list, first_prompt_id: int, extra_fields: dict
) -> list[dict]:
    return [
        {
            "prompt_id": first_prompt_id + index // 3,
            "attempt": index % 3 + 1,
            "task": task,
            "reply": text,
            **extra_fields,
        }
        for index, text in enumerate(texts)
    ]


EDGE_CASE_ROWS = {
    "tickets": [
        {
            **_make_ticket(index),
            "comments": _cycle_value(
                [None, [], [None], [" a\n", None, "", "b"]], index
            ),
        }
        for index in range(60)
    ],
    "summaries": [
        {
            "summary_id": BIG_ID + index,
            "description": _cycle_value(DESCRIPTIONS, index),
            "summary": _cycle_value(DESCRIPTIONS[:19], index),
        }
        for index in range(50)
    ],
    "export_records": [
        {"record_id": BIG_ID + index, "export_name": "awkward", "payload": text}
        for index, text in enumerate(PAYLOADS)
    ],
    "topic_tickets": [
        {
            **_make_ticket(index),
            "summary": _cycle_value(["Credit note", None, " ", "None", "the"], index),
            "topic": _cycle_value([40, 41, 42, -1, None, 3], index),
            "topic_probability": _cycle_value(
                [1.0, None, float("nan"), 0.0, 1.0], index
            ),
            "embedding": (
                axis_vector(index % 3)
                if index % 7
                else _cycle_value([None, axis_vector(0, length=0)], index)
            ),
        }
        for index in range(60)
    ]
    + [{"ticket_id": -1, "topic": 50, "category": "", "summary": "the"}],
    "report_tickets": [
        {"row_no": BIG_ID + index, "summary": _cycle_value(DESCRIPTIONS, index)}
        for index in range(20)
    ],
    "workbook_rows": [
        {"row_no": BIG_ID + index, "workbook": "a/b c", "created": text}
        for index, text in enumerate(TIMESTAMP_STRINGS)
    ],
    "chat_requests": [_make_request(index) for index in [*range(48), 4, 4, 9]],
    "conversations": [
        {"conv_id": BIG_ID, "turn": turn, "role": role, "text": text}
        for turn, role, text in [
            (BIG_ID, "USER", "far later"),
            (1, "user", "b"),
            (1, "user", "a"),
            (-300, "user", ""),
            (2, "assistant", "z"),
            (2, "user", "loses to the assistant"),
            (None, "user", "no turn"),
            (3, None, "no role"),
            (700, "user", "two\nlines"),
        ]
    ],
    "model_replies": [
        *_make_replies("subtopics", SUBTOPIC_REPLIES, BIG_ID, {"topic": 40}) * 2,
        *_make_replies(
            "fields", FIELD_REPLIES, BIG_ID + 2, {"topic": 40, "subtopic": "Twin"}
        ),
        {
            "prompt_id": -1,
            "attempt": 1,
            "task": "subtopics",
            "reply": '{"id": 0, "subtopics": ["Of no topic"]}',
        },
        {
            "prompt_id": -1,
            "attempt": 2,
            "task": "subtopics",
            "topic": 41,
            "reply": '{"id": 0, "subtopics": ["Own"]}',
        },
        *_make_replies(
            "priority", [None, "High", "Low"], BIG_ID + 10, {"ticket_id": BIG_ID}
        ),
        *_make_replies(
            "priority", ["\xa0Low\n", "low"], BIG_ID + 11, {"ticket_id": BIG_ID + 3}
        ),
    ],
    "subtopic_catalog": [
        {
            "entry_no": 100,
            "topic": 40,
            "subtopics": [{"phrase": "Replaced", "embedding": axis_vector(0)}],
        },
        {
            "entry_no": 101,
            "topic": 40,
            "subtopics": [
                None,
                {"phrase": None, "embedding": axis_vector(0)},
                {"phrase": "Twin", "embedding": axis_vector(0)},
                {"phrase": "Later twin", "embedding": axis_vector(0)},
                {"phrase": " No vector", "embedding": None},
            ],
        },
        {
            "entry_no": 102,
            "topic": 41,
            "subtopics": [
                {"phrase": "Opposite", "embedding": axis_vector(1, length=-1)}
            ],
        },
    ],
    "field_schemas": [
        {
            "entry_no": 100,
            "topic": 40,
            "subtopic": "NO VECTOR\t",
            "required_fields": [
                {
                    "field_name": name,
                    "supplied_by": "system" if name == "Stock" else "user",
                }
                for name in (
                    "Site Code",
                    "Stock",
                    "Odd {name}",
                    "Case Count",
                    "Order Code",
                )
            ],
        },
        {
            "entry_no": 101,
            "topic": 40,
            "subtopic": "no vector",
            "required_fields": None,
        },
        {"entry_no": 102, "topic": 40, "subtopic": None, "required_fields": []},
    ],
    "priority_rules": [
        {"rule_id": 200, "profile": "batch", "keyword": "help", "points": 1},
        {"rule_id": 201, "profile": "batch", "keyword": "Never Matches", "points": 3},
        {"rule_id": 202, "profile": "batch", "keyword": "café", "points": 0},
        {"rule_id": 203, "profile": "serving", "topic": 40, "points": 1},
        {"rule_id": 204, "profile": "serving", "topic": 40, "points": 1},
        {"rule_id": 205, "profile": "other", "keyword": "rice", "points": 3},
        {"rule_id": 206, "profile": "batch", "points": 3},
    ],
    "lexicon": [
        {
            "token": "x_y",
            "token_no": 5000,
            "lemma": "Éclair-à-la-Mode",
            "pos": "NOUN",
            "is_stop": True,
        }
    ],
}
