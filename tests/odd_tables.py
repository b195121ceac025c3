"""Small synthetic input tables in which nearly every row is an edge case."""

import json
import random

from tests.builders import (
    NAN,
    make_leaderboard_response,
    make_lookup_request,
    make_match_body,
    make_player,
    make_player_response,
    make_response,
    make_participant,
)

# Deliberately invalid synthetic response bodies, mapped to their rejection reasons.
BAD_BODIES = {
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "<html>busy</html>": "malformed",
    '[{"data": [], "included": []}]': "malformed",
    '{"data": [], "included": []': "malformed",
    '{"data": [], "included": []} trailing': "malformed",
    '{"data": [], "included": []}}': "malformed",
    "{'data': [], 'included': []}": "malformed",
    "{}": "missing_field",
    '{"Data": [], "Included": []}': "missing_field",
    '{"data": {"id": "x"}, "included": "none"}': "missing_field",
}
LONG_MATCH_LIST = [f"long{index:02d}" for index in range(52)]
PATH_UNSAFE_NAME = '../"Ann", 안/😀'


def _bad_responses(first_id: int, **request_fields) -> list[dict]:
    return [
        make_response(first_id + index, body, minute=-9, **request_fields)
        for index, body in enumerate(BAD_BODIES)
    ]


def _leaderboards() -> list[dict]:
    duplicate = make_leaderboard_response(
        1, ["ann", None, "ann", "bob", "nobody", "long"]
    )
    return [
        duplicate,
        duplicate,
        make_leaderboard_response(2, ["cat", "dan", "eve"]),
        make_leaderboard_response(
            3, ["ann", "cat"], season="season-37", game_mode="duo"
        ),
        make_leaderboard_response(4, ["ann"], platform="steam"),
        make_leaderboard_response(5, [], game_mode="solo"),
        make_leaderboard_response(
            6, ["bob"], status=500, platform="steam", game_mode="duo"
        ),
        *_bad_responses(10, season="season-38", game_mode="squad"),
    ]


def _players() -> list[dict]:
    latest = make_player_response(
        2,
        [
            None,
            make_player(
                "ann",
                [
                    "m1",
                    None,
                    "m1",
                    "m2",
                    "duo",
                    "failed",
                    "unknown",
                    "stored",
                    "😀",
                    "ｚ",
                ],
                name=PATH_UNSAFE_NAME,
            ),
            make_player("ann", ["m2"], name="second in its response"),
            make_player(None, ["m1"], name="no id"),
            make_player(
                "bob", ["m1", "m2", "broken", "nomode"], name="Twin", banType=None
            ),
            make_player("cat", ["m2", "m1"], name="Twin", banType="Innocent"),
            {"id": "dan"},
            {
                "id": "eve",
                "attributes": None,
                "relationships": {"matches": {"data": [None]}},
            },
            make_player("fay", ["m1"], name="", banType="innocent"),
        ],
        minute=5,
    )
    return [
        make_player_response(
            1,
            [make_player("ann", ["m2"], name="tied but older", banType="PermanentBan")],
            minute=5,
        ),
        latest,
        latest,
        make_player_response(
            3, [make_player("ann", ["m1"], name="Twin", banType="")], platform="steam"
        ),
        make_player_response(
            4, [make_player("ann", [], name="refused")], minute=9, status=None
        ),
        *_bad_responses(10),
        make_player_response(
            40,
            [
                make_player("dan", ["m1"], name="Old"),
                make_player("long", LONG_MATCH_LIST, name="Long"),
            ],
            minute=1,
        ),
    ]


def _matches() -> list[dict]:
    m1_participants = [
        make_participant("ann", kills=2),
        make_participant("ann", kills=7, damageDealt=0.25, timeSurvived=240),
        make_participant("bob", kills=9),
        make_participant("cat", timeSurvived=239),
        make_participant("fay", kills=None, longestKill=None),
        make_participant("ai.0"),
        make_participant("ai.0", winPlace=0),
        make_participant(None, kills=9),
        None,
    ]
    m2_participants = [
        make_participant("ann", heals=None),
        make_participant("bob", damageDealt=0.0),
        make_participant("cat", kills=5),
    ]
    duplicate = make_response(2, make_match_body(m2_participants), match_id="m2")
    return [
        make_response(
            1,
            make_match_body(
                [make_participant("ann"), make_participant("ghost", kills=8)]
            ),
            minute=8,
            match_id="m1",
        ),
        duplicate,
        make_response(
            3, make_match_body([make_participant("ann", kills=9)]), match_id="m2"
        ),
        make_response(
            4, make_match_body([make_participant("ann")], "Squad"), match_id="duo"
        ),
        make_response(
            5, make_match_body([make_participant("bob")], None), match_id="nomode"
        ),
        make_response(
            6, make_match_body([make_participant("ann")]), status=429, match_id="failed"
        ),
        make_response(7, make_match_body([make_participant("bob")]), match_id="broken"),
        make_response(
            8,
            f' \n{make_match_body([], note="Île", pipeline_settings={"platform": "old"})}\t',
            match_id="😀",
        ),
        make_response(9, '{"included": []}', match_id="ｚ", platform="steam"),
        *_bad_responses(10, match_id="m2"),
        *(
            make_response(
                100 + index,
                make_match_body(
                    [make_participant("long")], "duo" if index < 49 else "squad-fpp"
                ),
                match_id=match_id,
            )
            for index, match_id in enumerate(LONG_MATCH_LIST)
        ),
        duplicate,
        make_response(
            200,
            make_match_body(m1_participants),
            minute=1,
            match_id="m1",
            platform="steam",
        ),
    ]


def _archive() -> list[dict]:
    settings = {"platform": "kakao", "game_mode": "duo", "user_type": "abnormal"}
    participants = [
        make_participant("ann"),
        make_participant("bob", kills=None),
        make_participant("bob"),
        make_participant("cat", damageDealt=None),
        make_participant("nobody"),
    ]
    bodies = {
        "stored": json.dumps(
            json.loads(make_match_body(participants, pipeline_settings=settings)),
            indent=2,
        ),
        "plain": make_match_body(participants, "solo"),
        "broken": make_match_body(participants)[:-1],
        "empty": "",
        "no items": json.dumps(
            {
                "data": {"attributes": {"gameMode": "squad"}},
                "pipeline_settings": settings,
            }
        ),
    }
    return [
        {"match_id": match_id, "platform": "kakao", "body": body}
        for match_id, body in bodies.items()
    ]


def _requests() -> list[dict]:
    lookup_keys = [
        (name, "kakao")
        for name in (
            PATH_UNSAFE_NAME,
            "Twin",
            "Twin",
            "twin",
            "Twin ",
            "Old",
            "Long",
            "",
            None,
        )
    ]
    lookup_keys += [("Twin", "steam"), ("Twin", None)]
    routes = [("summary", None), ("details", None), ("report", None), ("Summary", None)]
    routes += [
        ("percentile", feature)
        for feature in ("kills", "roadKills", "vehicleDestroys", "Kills", None)
    ]
    request_fields = [
        (route, name, platform, feature)
        for route, feature in routes
        for name, platform in lookup_keys
    ]
    requests = [
        make_lookup_request(request_id, *fields)
        for request_id, fields in enumerate(request_fields)
    ]
    return requests + requests[:30]


def _documents(rng: random.Random, count: int) -> list[dict]:
    def make_random_participant() -> dict:
        return make_participant(
            f"p{rng.randrange(9)}",
            kills=rng.randrange(4),
            winPlace=2 ** rng.randrange(3),
        )

    incomplete_participants = [
        None,
        make_participant(None, heals=None),
        make_participant(kills=None),
        make_participant(longestKill=NAN, winPlace=0),
        make_participant(killPlace=0),
    ]
    participant_lists = [
        None,
        [],
        incomplete_participants,
        [make_participant("copy")] * 8,
        *([make_random_participant() for _ in range(3)] for _ in range(count)),
    ]
    return [
        {"doc_id": doc_id, "match_id": None, "participants": participants}
        for doc_id, participants in enumerate(participant_lists)
    ]


def _training_files() -> list[dict]:
    document = {
        "other": 1,
        "participants": [
            make_participant("a"),
            None,
            {"kills": 3},
            make_participant("a"),
        ],
    }
    valid_json = json.dumps(
        [{}, document, None, {"participants": []}, document], indent=1
    )
    contents = [valid_json.replace("\n", "\r\n"), f"\n {json.dumps(document)}"]
    # Deliberately malformed or empty synthetic files.
    contents += [valid_json[:-2], valid_json + "]", "", "[]", "null", "3"]
    return [
        {
            "file_id": file_id,
            "cohort": ("normal", "banned")[file_id % 2],
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _population(rng: random.Random) -> list[dict]:
    def make_row(row_id: int) -> dict:
        values = make_participant(
            rng.choice(["ai.0", "ai.0", "a", "b", None, f"once{row_id}"]),
            kills=rng.choice([0, 1, 1, 2, 3, 6, 40, None]),
            headshotKills=rng.randrange(3),
            damageDealt=rng.choice(
                [NAN, None, 100.0, 100.0, *(rng.randrange(4000) / 8 for _ in range(8))]
            ),
            longestKill=rng.randrange(-8, 64) / 4,
            winPlace=rng.choice([0, 1, 2, 9, 9, None]),
            vehicleDestroys=None if row_id % 5 == 0 else row_id % 2,
        )
        return {"row_id": row_id, **values, "banned": int(row_id % 5 == 0)}

    return [make_row(row_id) for row_id in range(150)]


def _population_files() -> list[dict]:
    contents = [
        'kills,"playerId",note,banned\r\n3.0,"a ""b"", c",x,1\r\n\r\n'
        '"1,204",,"",2\r\n1,a\r\n1,a,x,0,extra\r\n-1e2,b,,0',
        "playerId,heals,banned\nsame,NaN,0\nsame,NaN,0\nc, 4,1.0\nd,1d,\ne,Infinity,0\nf,+7,1\n",
        "kills,banned\n",
        "",
    ]
    return [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "leaderboard_responses": _leaderboards(),
        "player_responses": _players(),
        "match_responses": _matches(),
        "match_archive": _archive(),
        "lookup_requests": _requests(),
        "normal_documents": _documents(rng, 30),
        "banned_documents": _documents(rng, 6),
        "training_files": _training_files(),
        "population": _population(rng),
        "population_files": _population_files(),
    }
