"""Small edge-case tables for tests. All data is synthetic, including the corrupt files and malformed text."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.files import noise, png, tarred, zipped
from tests.plain import MACROS
from tests.support import Dataset

NOW = datetime(2025, 3, 1, 23, 59, 50, tzinfo=UTC)
HEADER = b"Title,Ingredients,Instructions,Image_Name\n"
GOOD_RECORD = b"Soup,\"['leek', 'sea salt']\",Simmer for about 20 minutes.,soup\n"

TITLES = [
    "Red Soup",
    "red soup",
    None,
    "",
    " Pork Bread ",
    "100% Rye_(v2).",
    "Crème Brûlée",
    "🍲 Stew",
    "Ｚiti",
    "Turkey Salad",
]
INGREDIENTS = [
    None,
    "",
    "[]",
    " [ 'a' , \"b's\", ] ",
    "[,]",
    "['a' 'b']",
    "['cut off', 'mid",
    "['two\nlines']",
    r"""['tab\there', 'it\'s', "say \"hi\"", '\xbd cup', '\u00e9\d', 'back\\slash', '']""",
    "1/2 teaspoon Salt, divided,, 2 cups flour, 3 cloves garlic",
    "\u00a0 1 lb. beef\u2009,2 eggs, 1 1/2 cups milk, 1 cup chopped, 2 cupcakes, 8oz, diced]",
    "salt, salt, SALT, oil",
    "salt, oil, leek",
    "salt, oil, leek, rice, kale",
    "salt, oil, leek, rice, kale, ham, fig",
    "oil, leek, rice, kale, ham, fig, yam, cod",
    ", ".join(f"spice {number}" for number in range(60)),
    ", ".join(f"spice {number}" for number in range(15, 75)),
]
INSTRUCTIONS = [
    None,
    "",
    " . \u00a0.. ",
    "Mix. Bake 20 minutes. Cool 1\u00a0HOUR.",
    "Simmer 1.5 hours.\r\nRoast 3-4 hours,\r then take a 10-minute rest.\\",
    'Wait 1234567890123 minutes, "or so".\n',
    "Wait 999999999999 hours. <|endoftext|>  Then\t\teat ½ of it.",
    "NA",
    "Stir the big pan gently for 2 minutes. " * 300,
]
IMAGE_NAMES = [
    "soup",
    "soup",
    "soup",
    None,
    "",
    "both",
    "both.png",
    " Pork Bread!",
    "deep",
    "missing",
    "broken",
    "thin",
    "UPPER",
]
TEXTS = [
    None,
    "",
    "hello",
    "\u00a0TITLE: Pie\nINGREDIENTS: ['egg', 'egg', ' salt ', '']\nINSTRUCTIONS: Mix.\nBake.\nBake.\n Bake.\r\n",
    "INSTRUCTIONS: Preheat oven.",
    "chatter\nTITLE: Unknown\nTITLE:\nTITLE: Late\n"
    "INGREDIENTS:\n½ cup crème, salt-cod. leek\nTITLE: x\nrice\nINSTRUCTIONS:",
    "title: pie\nUse a Baking Sheet.\nINSTRUCTIONS: a INSTRUCTIONS: baking\nsheet\nINGREDIENTS: INGREDIENTS: None",
    "TITLE: Red Soup INGREDIENTS: salt, oils INSTRUCTIONS: "
    + "Mix the large skillet softly, stirring for 2 minute. " * 9,
]


def _make_recipes():
    for i in range(90):
        # A third of the recipes share the same ingredient list.
        yield {
            "recipe_id": 7 * i - 20,
            "title": TITLES[i % len(TITLES)] if i % 11 else f"Pasta {i}",
            "ingredients": (
                INGREDIENTS[i % len(INGREDIENTS)] if i < 60 else "salt, oil, leek, rice"
            ),
            "instructions": INSTRUCTIONS[i * 4 // 3 % len(INSTRUCTIONS)],
            "image_name": IMAGE_NAMES[i % len(IMAGE_NAMES)],
            "calories": [None, 450.5, 610.0, -0.75, 3e12][i % 5],
            "protein": i % 8 * 7.25,
            "carbs": None if i % 4 == 0 else 50.0,
            "fat": i % 3 * 12.0,
            "difficulty": [None, "Easy", "MEDIUM", "hard", " hard", "unrated", "Hard"][
                i % 7
            ],
        }


def _make_image_files():
    return {
        "soup.jpg": png(noise(1), filters=range(5)),
        "both.jpeg": png(noise(2, channels=4), 6, (4, 3)),
        "both.png": png(noise(3, channels=1), 0, (1, 2)),
        "old/Pork_Bread.PNG": png(noise(4, channels=2), 4, (3,)),
        "new/pork bread.jpg": png(noise(5))[:-6],
        "a/b/deep.jpg": png(noise(6, channels=1) % 4, 3, palette=noise(7, 1, 4)),
        "broken.png": b"",
        "thin.png": png(noise(8, 1, 230)),
        "UPPER.JPG": png(noise(9, 1, 1)),
        "large": png(noise(10, 259, 256)),
        "._soup.jpg": b"not a picture",
        ".jpg": png(noise(11, 224, 224)),
    }


def _make_recipe_files():
    return [
        HEADER + GOOD_RECORD * 40,
        b"",
        b"\n\r\n",
        HEADER,
        b"\xef\xbb\xbf" + HEADER + GOOD_RECORD,
        b'\r\n,"Title", Ingredients\t,Instructions,Main IMAGE,image_2,Fat,Calories\r\n\r\n'
        b'0,"a ""b""",NA,"x\r\n\r\ny",both,,1.5,1e3',
        b'Image_Name,Instructions,Title,Title,Ingredients,Calories\nthin,"",5" pan,second, null,about 5\nsoup\n',
        HEADER + b"Caf\xe9,rice and beans,Boil it all until it is done.,both\n",
        HEADER
        + b"a,b,c,d,e\nPie,a long list of things,Bake it until it is done.,broken\n",
        HEADER + GOOD_RECORD + b'Tart,"cut ""off',
        b"Title,Instructions,Image_Name\na,b,c\n",
        b"Title,Ingredients,Instructions\na,b,c\n",
        HEADER
        + b',flour and some water,Knead it until it is smooth.,soup\nSoup,None,"ab"cd,soup\nPie,x,y,\n',
    ]


def _make_archives():
    members = [
        ("pictures/", b""),
        ("pictures/Soup.JPG", png(noise(20))),
        ("crème.txt", b""),
        ("broken.png", b"junk"),
    ]
    return [
        zipped([*members, ("crème.txt", b"later")]),
        tarred(
            [*members, ("both.png", png(noise(21))), ("only-here.jpg", png(noise(22)))]
        ),
        tarred(
            [("a/soup.png", png(noise(23))), ("b/soup.png", png(noise(24, 30, 7)))],
            compress=True,
        ),
        zipped(members)[:-30],
        tarred(members[1:2] * 2)[:1024],
        tarred(members, compress=True)[:-5],
        zipped([]),
        b"",
        b"Rar!\x1a\x07\x00",
    ]


def _make_requests():
    ingredient_lists = [
        None,
        [],
        [None, " ", "nothing"],
        ["salt", " OIL\u00a0", "salt", None, "leek", "rice", "kale", "salt"],
        ["rice", "leek", "oil", "salt"],
        ["ham", "fig", "kale", "salt"],
        ["salt", "oil", "unheard of"],
    ]
    terms = [
        None,
        "",
        " SOUP ",
        "soup",
        "%",
        "_(",
        "e",
        "ÈME",
        "eme",
        "🍲",
        "red soup and more",
        "ork bread",
        "a 1",
    ]
    targets = [
        (2000, 100, 200, 50),
        (0, 0, 0, 0),
        (1500, None, 100, 30),
        (90000, 5, 900, -4),
        (1671, 65, 150, 36),
    ]
    yield from (
        {"kind": kind, "entries": entries}
        for kind in ("pantry", "similar_list")
        for entries in ingredient_lists
    )
    yield from (
        {"kind": kind, "title_term": term}
        for kind in ("time", "similar_title")
        for term in terms
    )
    yield from ({"kind": "meal", **dict(zip(MACROS, amounts))} for amounts in targets)


def _make_batch_losses(rng):
    loss_curves = {
        1: [3, 2, 2, 2.5, None, 2, 4, 3, 1],
        2: [1],
        3: [5, 4, 4, 4, 4, 4, 3],
        4: [None, None],
        5: [1, 1],
    }
    for run_id, curve in loss_curves.items():
        for epoch, val_loss in enumerate(curve, 1):
            for step, train_loss in enumerate(
                [0.1, None, math.nan, math.inf, 3e9][: 1 + epoch % 5]
            ):
                yield run_id, epoch, "train", step, (
                    train_loss if epoch != 2 else None
                ), rng.choice([None, math.nan, 0.3])
            if val_loss is not None:
                yield run_id, epoch, "val", 0, 0.0, 1.0
                yield run_id, epoch, "val", 0, float(val_loss), rng.choice(
                    [None, 0.25, 0.5]
                )


def _make_token_scores():
    log_prob = math.log(0.25)
    return [
        ([1, 2, 3], [log_prob] * 3),
        (None, [log_prob]),
        ([1], None),
        ([1, 2], [log_prob]),
        ([], []),
        ([-100, None], [math.nan, -1.0]),
        ([-100, 4, 5], [None, -1.0, -2.0]),
        ([4, 5], [None, -1.0]),
        ([7] * 402, [-1.0] * 400 + [-math.inf, -1.0]),
        ([-100] * 400 + [7], [-1.0] * 401),
    ]


def _make_photos(rng):
    for photo_id in range(40):
        vector = [rng.gauss(photo_id % 2, 0.5) for _ in range(128)]
        edge_case_vectors = [
            None,
            [],
            vector[:-1],
            [*vector[1:], None],
            [math.nan, *vector[1:]],
            [-math.inf] * 128,
            [0.0] * 128,
        ]
        yield {
            "photo_id": photo_id,
            "split": ["train", "train", "val", None, "train"][photo_id % 5],
            "title": (
                None
                if photo_id % 9 == 0
                else ["Beef Curry", "No Such Dish"][photo_id % 2]
            ),
            "features": (
                edge_case_vectors[photo_id]
                if photo_id < len(edge_case_vectors)
                else vector
            ),
        }


def _make_model_weights(base_dataset):
    for row in base_dataset.rows("model_weights"):
        if row["layer"] == "pixel_head":
            row["title"] = [*TITLES, "No Such Dish"][row["unit"] % 11]
        yield row


def build(folder, base_dataset):
    """Write the edge-case tables, taking the supplied model and keyword lists from ``base_dataset``."""
    rng = random.Random(1)
    dataset = Dataset.empty(folder)

    def write_table(table, columns, rows, with_duplicates=False):
        rows = [dict(zip(columns.split(), row)) if columns else row for row in rows]
        dataset.add(table, rows[::-2])
        dataset.add(table, rows[-2::-2] + (rows[::3] if with_duplicates else []))

    recipes = list(_make_recipes())
    recipe_ids = [recipe["recipe_id"] for recipe in recipes]
    requests = [
        row | {"request_id": i * 9001, "requested_at": NOW}
        for i, row in enumerate(_make_requests())
    ]
    drafts = [
        (request["request_id"], attempt, slot, rng.choice([*recipe_ids[:9], 999_999]))
        for request in [*requests[-6:], {"request_id": -1}]
        for attempt in range(1, 5)
        for slot in range(1, attempt + 2)
    ]
    paths = [
        "pie.jpg",
        "dir.x/Pork_pie-o'neil.2.JPG",
        "shrimp/default",
        "..ßa_ǆx",
        "é.png",
    ]
    generations = [
        (
            i,
            i % 3 + 1,
            rng.choice([None, 999_999, *recipe_ids[:30]]),
            paths[i % 5],
            text,
            None,
            NOW + timedelta(0, i),
        )
        for i, text in enumerate(TEXTS * 5)
    ]
    keywords = [
        row
        for row in base_dataset.rows("keyword_lists")
        if row["list_name"] != "target"
    ]
    keywords += [
        {"list_name": "target", "priority": -i, "keyword": pattern, "text": ""}
        for i, pattern in enumerate(["so.*p", "nothing", "oup", "both"])
    ]
    write_table("recipes", "", recipes)
    write_table(
        "image_files",
        "path content modified_at",
        [(*file, NOW) for file in _make_image_files().items()],
    )
    write_table(
        "recipe_files",
        "file_id content file_name",
        [(*file, "a.csv") for file in enumerate(_make_recipe_files())],
    )
    write_table(
        "image_archives",
        "archive_id content archive_name",
        [(*file, "a.zip") for file in enumerate(_make_archives())],
    )
    write_table("cook_requests", "", requests, with_duplicates=True)
    write_table(
        "plan_drafts", "request_id attempt slot recipe_id", drafts, with_duplicates=True
    )
    write_table(
        "generations",
        "generation_id run_id recipe_id image_path text error created_at",
        generations,
        with_duplicates=True,
    )
    write_table(
        "token_scores",
        "generation_id label_ids log_probs",
        [(i, *row) for i, row in enumerate(_make_token_scores())],
        True,
    )
    logs = [(i, NOW, *row) for i, row in enumerate(_make_batch_losses(rng))]
    write_table(
        "batch_losses",
        "log_id logged_at run_id epoch split step loss accuracy",
        logs,
        with_duplicates=True,
    )
    write_table("photo_features", "", _make_photos(rng))
    write_table("model_weights", "", _make_model_weights(base_dataset))
    write_table("keyword_lists", "", keywords)
    write_table("text_model", "", base_dataset.rows("text_model"))
    return dataset
