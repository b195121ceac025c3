"""Column names, keys and types shared by all jobs."""

# Statistics that the game records per player per match.
STATISTIC_TYPES = {
    "DBNOs": "bigint",
    "assists": "bigint",
    "boosts": "bigint",
    "damageDealt": "double",
    "headshotKills": "bigint",
    "heals": "bigint",
    "killPlace": "bigint",
    "killStreaks": "bigint",
    "kills": "bigint",
    "longestKill": "double",
    "rideDistance": "double",
    "roadKills": "bigint",
    "timeSurvived": "bigint",
    "vehicleDestroys": "bigint",
    "walkDistance": "double",
    "winPlace": "bigint",
}
STATISTICS = tuple(STATISTIC_TYPES)

# The training pipeline and the serving models use different 14-feature subsets of the statistics.
TRAIN_FEATURES = tuple(
    name for name in STATISTICS if name not in ("heals", "walkDistance")
)
SERVE_FEATURES = tuple(
    name for name in STATISTICS if name not in ("roadKills", "vehicleDestroys")
)
RANK_COLUMNS = ("killPlace", "winPlace")
ANOMALY_FEATURES = ("damageDealt", "kills", "longestKill")

PLAYER_KEY = ("platform", "playerId")
LEADERBOARD_KEY = ("platform", "season", "game_mode")
HISTORY_KEY = (*PLAYER_KEY, "match_pos", "item_pos")
TRAINING_KEY = ("banned", "doc_id", "pos")

CLASSES = (0, 1)
MODELS = ("boosted", "forest")
SEED = 42


def participant_type(statistics=STATISTICS) -> str:
    """Return the DDL of the participant struct. Passing fewer statistics lets the JSON reader skip the others."""
    fields = [
        "playerId: string",
        *(f"{name}: {STATISTIC_TYPES[name]}" for name in statistics),
    ]
    return f"struct<{', '.join(fields)}>"
