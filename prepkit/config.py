"""Column roles and thresholds of the track catalogue, kept in one place."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 14 audio and catalogue features that are described, scaled and imputed.
FEATURES = (
    "popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature",
)

# Columns checked for IQR outliers: the saved row number and the 14 features.
OUTLIER_COLUMNS = ("row_no",) + FEATURES

# The 21 columns of an export file, in file order (the blank first header is row_no).
FILE_COLUMNS = (
    "row_no", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
    "track_genre",
)

# Spark types of the export file's columns, as the typed track table stores them.
FILE_COLUMN_TYPES = {
    "row_no": "bigint", "track_id": "string", "artists": "string", "album_name": "string",
    "track_name": "string", "popularity": "bigint", "duration_ms": "bigint",
    "explicit": "boolean", "danceability": "double", "energy": "double", "key": "bigint",
    "loudness": "double", "mode": "bigint", "speechiness": "double", "acousticness": "double",
    "instrumentalness": "double", "liveness": "double", "valence": "double", "tempo": "double",
    "time_signature": "bigint", "track_genre": "string",
}


@dataclass(frozen=True)
class TrackConfig:
    """Defaults of the track preparation run; every operator also takes them as arguments."""

    features: tuple[str, ...] = FEATURES
    outlier_columns: tuple[str, ...] = OUTLIER_COLUMNS
    category: str = "track_genre"
    flag: str = "explicit"
    targets: tuple[str, ...] = ("explicit", "mode")
    clip_column: str = "danceability"
    iqr_k: float = 1.5
    test_size: float = 0.30
    seed: int = 42
    key: tuple[str, ...] = ("export_id", "row_no")
    missing_label: str = "Missing"
    unknown_label: str = "Unknown"
    drop_threshold_pct: float = 30.0
    row_drop_max_loss: float = 0.05
    embedding_dim: int = 3
    hist_bins: int = 25
    kde_points: int = 200
    top_k: int = 20
    scatter_pairs: tuple[tuple[str, str], ...] = field(
        default=(("danceability", "popularity"), ("energy", "popularity"))
    )
