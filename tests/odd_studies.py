"""Synthetic study settings, gaze positions and study folders that cover edge cases."""

from __future__ import annotations

from gazeloom.schemas import COMMON_TABLES, AOI_BOUND_COLUMNS
from tests.odd_tables import BASE_ID, FAMILIES, NAN, RandomDataGenerator

REPLACEMENT_RULES = [
    None,
    {"old_text": "", "new_text": "x"},
    {"old_text": "cat", "new_text": None},
    {"old_text": None, "new_text": "x"},
    {"old_text": ".", "new_text": "?"},
    {"old_text": "cat", "new_text": "$1\\dog"},
    {"old_text": "dog2", "new_text": ""},
    {"old_text": "dog", "new_text": "cat"},
]
PICTURES = [
    {"image": "cat", "english_label": "overruled", "novelty": "novel"},
    {"image": "Cat7 ", "english_label": None, "novelty": "new"},
    {"image": "dog", "english_label": " Hound", "novelty": " Novel "},
    {"image": "3", "english_label": "nothing", "novelty": "novel"},
    None,
]

# CSV contents for a valid hand-coded study and for a study with many validation errors.
VALID_FILES = {
    name: ",".join(columns)
    + "\n"
    + ",".join("NA" if column == "aoi_region_set_id" else "0" for column in columns)
    for name, columns in COMMON_TABLES.items()
    if name not in ("xy_timepoints", "aoi_region_sets")
}
MALFORMED_FILES = [
    ("datasets", "dataset_id\n5"),
    (
        "datasets",
        '﻿"","cite","dataset_id"\r\n"1"," a, ""b""\r\n\r\nc\\",1\r\n\r\n2,"NA",0',
    ),
    ("subjects", VALID_FILES["subjects"] + "\n0,,,again\nNA\n-1\n64\n1.5\n\n"),
    ("stimuli", ""),
    (
        "trials",
        VALID_FILES["trials"] + "".join(f"\n{n},1,{n % 3}" for n in range(1, 128)),
    ),
    ("trial_types", 'trial_type_id,aoi_region_set_id,full_phrase\n0,0,é😀\n1,x,""'),
    ("aoi_region_sets", "\n"),
    (
        "xy_timepoints",
        "xy_timepoint_id,x,y,t_norm,trial_id\n1,1e2,NaN,-25,127\n0,.5,abc,x,128",
    ),
    ("notes", "trial_id\n0"),
]


def make_edge_case_studies(seed: int) -> dict[str, list[dict]]:
    """Generate rows for ``study_settings``, ``study_folders`` and the two position tables."""
    rng = RandomDataGenerator(seed)
    studies = [
        *(f"odd {family}" for family in FAMILIES),
        "odd sheets",
        "mixed/ü=1%",
    ] * 2
    settings = [
        {
            "setting_id": BASE_ID + index,
            "study": study,
            "cite": f"Citation {index}",
            "shortcite": rng.mostly(f"Short {index}"),
            "onset_ms": rng.pick(0, 33, 100, 2013, -40, None),
            "screen_w": rng.pick(801, 1680, 3000, None),
            "screen_h": rng.pick(600, None),
            "replacements": (
                REPLACEMENT_RULES if study == "odd sheets" else rng.pick([], None)
            ),
            "pictures": PICTURES if study == "odd tracker" else rng.pick([], None),
        }
        for index, study in enumerate(studies)
    ]
    files = [("Sound", *file) for file in VALID_FILES.items()] + [
        ("Écarté", *file) for file in MALFORMED_FILES
    ]
    folders = [
        {
            "file_id": BASE_ID + index,
            "folder": folder,
            "table_name": name,
            "content": text.encode(),
        }
        for index, (folder, name, text) in enumerate(
            [*files, ("only notes", "notes", "")]
        )
    ]
    region_sets = [
        (0, 80, 0, 80, 40, 120, 0, 80),
        (None, 80, 0, 80, 0, 120, -9, 80),
        (80, 0, 0, 80) * 2,
    ]
    coordinates = (0.0, 39.999, 40.0, 60.0, 80.0, 100.0, -1.0, NAN, None)
    positions = [
        {
            "xy_timepoint_id": BASE_ID + index,
            "x": rng.choice(coordinates),
            "y": rng.choice(coordinates),
            "t_norm": rng.pick(0, 25, None),
            "administration_id": rng.mostly(BASE_ID + rng.randrange(11)),
            "trial_id": rng.mostly(BASE_ID + rng.randrange(31)),
        }
        for index in range(700)
    ]
    return {
        "study_settings": settings,
        "study_folders": folders,
        "aoi_region_sets": [
            {
                "aoi_region_set_id": BASE_ID + index,
                **dict(zip(AOI_BOUND_COLUMNS, bounds)),
            }
            for index, bounds in enumerate(region_sets)
        ],
        "xy_timepoints": positions,
    }
