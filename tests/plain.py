"""Unoptimized pure-Python reference implementations of the job logic, used to verify the Spark results."""

import ast
import csv
import gzip
import io
import math
import re
import struct
import tarfile
import unicodedata
import warnings
import zipfile
import zlib
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from stockpot.functions.csv_text import NA_VALUES
from stockpot.functions.ingredients import PREPARATION_TERMS, UNITS
from stockpot.functions.stemming import stem
from stockpot.functions.tokens import resolve_vocabulary_path

MACROS = ("calories", "protein", "carbs", "fat")
MARKERS = ("TITLE:", "INGREDIENTS:", "INSTRUCTIONS:")
TEXT_HEADERS = {
    "title": "Title",
    "ingredients": "Ingredients",
    "instructions": "Instructions",
}


def items(text):
    quantity_pattern = re.compile(rf"^[0-9]+(/[0-9]+)?\s*({'|'.join(UNITS)})")
    names = (
        quantity_pattern.sub("", entry.strip().lower()).strip()
        for entry in re.sub("['\"]", "", text or "").split(",")
    )
    return [name for name in names if name not in ("", *PREPARATION_TERMS)]


def jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0.0


def list_entries(text):
    """Parse a list of plain string literals with ``ast.literal_eval``. Return None for any other input."""
    masked_text = re.sub(
        r"""'(\\.|[^'\\\r\n])*'|"(\\.|[^"\\\r\n])*\"""", "\0", text or ""
    )
    if not re.fullmatch(r"\[(\0(,\0)*,?)?]", re.sub(r"[ \t\r\n\f\v]", "", masked_text)):
        return None
    with warnings.catch_warnings(action="ignore"):
        return ast.literal_eval(text.strip())


def format_recipe_text(recipe, separator="\n"):
    return separator.join(
        f"{marker} {recipe[column] or ''}"
        for marker, column in zip(MARKERS, TEXT_HEADERS)
    )


def clean_recipe_text(recipe):
    if any(recipe[column] is None for column in (*TEXT_HEADERS, "image_name")):
        return None
    ingredients = "".join(
        c
        for c in recipe["ingredients"]
        if unicodedata.category(c)[0] in "LN" or c.isspace() or c in "_,.-"
    )
    instructions = re.sub(r"\s+", " ", recipe["instructions"])
    if len(ingredients) <= 10 or len(instructions) <= 20:
        return None
    return format_recipe_text(
        recipe | {"ingredients": ingredients, "instructions": instructions}, " "
    )


def is_picture_name(path):
    return path.lower().endswith((".jpg", ".jpeg", ".png"))


def image_key(name):
    name = name.strip().lower()
    return re.sub(
        r"[^\w\s-]", "", name.rsplit(".", 1)[0] if is_picture_name(name) else name
    ).replace(" ", "_")


def file_key(path):
    return image_key(path.split("/")[-1])


@cache
def tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_path())


def token_ids(text):
    return tokenizer().encode(text, add_special_tokens=False).ids


def pad_or_truncate(values, length, pad_value):
    return (values + [pad_value] * length)[:length]


def parse_csv_records(text):
    """Return the CSV records and whether the text ends in an unclosed quote.

    An unclosed quote is detected by appending a sentinel line, which then becomes part of the last field.
    """
    records = [
        record
        for record in csv.reader(io.StringIO(text + "\nend", newline=""))
        if record
    ]
    if records[-1] == ["end"]:
        return records[:-1], False
    records[-1][-1] = records[-1][-1].removesuffix("\nend")
    return records, True


def _get_field(record, position):
    value = record[position - 1] if position and position <= len(record) else ""
    return None if value in NA_VALUES else value


def parse_header(content):
    records, _ = parse_csv_records(content.decode("utf-8-sig", "replace"))
    names = [name.strip() for name in records[0]] if records else []
    positions = {
        name: position for position, name in reversed(list(enumerate(names, 1)))
    }
    image_column = next(
        (
            name
            for name in ["Image_Name", *names]
            if name in positions and "image" in name.lower()
        ),
        None,
    )
    text_positions = {
        f"{column}_at": positions.get(name) for column, name in TEXT_HEADERS.items()
    }
    status_flags = {
        "no_header": not names,
        "missing_column": None in text_positions.values(),
        "no_image_column": not image_column,
        "ok": True,
    }
    return {
        "status": max(status_flags, key=status_flags.get),
        **text_positions,
        "image_at": positions.get(image_column),
        "image_column": image_column,
    }, positions


def strict_records(file):
    header, positions = parse_header(file["content"])
    try:
        records, is_truncated = parse_csv_records(file["content"].decode("utf-8-sig"))
    except UnicodeDecodeError:
        return []
    if (
        header["status"] != "ok"
        or is_truncated
        or max(map(len, records)) > len(records[0])
    ):
        return []

    def parse_float(text):
        return (
            float(text)
            if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "")
            else None
        )

    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            **{
                column: _get_field(record, header[f"{column}_at"])
                for column in TEXT_HEADERS
            },
            "image_name": _get_field(record, header["image_at"]),
            **{
                macro: parse_float(_get_field(record, positions.get(macro.title())))
                for macro in MACROS
            },
            "difficulty": _get_field(record, positions.get("Difficulty")),
        }
        for record_no, record in enumerate(records[1:], 1)
    ]


def lenient_records(file):
    records, is_truncated = parse_csv_records(file["content"].decode("latin-1"))
    required_headers = TEXT_HEADERS | {"image_name": "Image_Name"}
    if not records or not set(required_headers.values()) <= set(records[0]):
        return []
    return [
        {"file_id": file["file_id"], "record_no": record_no}
        | {
            column: _get_field(record, records[0].index(name) + 1)
            for column, name in required_headers.items()
        }
        for record_no, record in enumerate(records[1 : len(records) - is_truncated], 1)
        if len(record) <= len(records[0])
    ]


def archive_members(content):
    try:
        if content[:2] == b"PK":
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                return {
                    name: archive.read(name)
                    for name in archive.namelist()
                    if not name.endswith("/")
                }
        content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
        with tarfile.open(fileobj=io.BytesIO(content)) as archive:
            members = {
                entry.name: archive.extractfile(entry).read()
                for entry in archive.getmembers()
                if entry.isfile()
            }
        return members if content.endswith(bytes(1024)) else {}
    except (zipfile.BadZipFile, tarfile.TarError, EOFError):
        return {}


@cache
def picture(content):
    """Decode a PNG to an RGB array byte by byte, following the PNG specification."""
    if not content.startswith(b"\x89PNG") or not content.endswith(b"IEND\xaeB`\x82"):
        return None
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color_type]
    stream = io.BytesIO(zlib.decompress(chunks[b"IDAT"]))
    rows = [[0] * (width + 1) * channels]
    for _ in range(height):
        filter_type = stream.read(1)[0]
        row = [0] * channels
        for x, value in enumerate(stream.read(width * channels)):
            row.append(
                (
                    value
                    + png_filter_predictor(
                        filter_type, row[x], rows[-1][x + channels], rows[-1][x]
                    )
                )
                % 256
            )
        rows.append(row)
    pixels = np.array(rows[1:], np.uint8).reshape(height, width + 1, channels)[:, 1:]
    if color_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return pixels[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]


def png_filter_predictor(filter_type, left, up, upper_left):
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def resize_nearest(rgb):
    rows, columns = (
        [(2 * index + 1) * length // 448 for index in range(224)]
        for length in rgb.shape[:2]
    )
    return rgb[rows][:, columns]


def resize_bilinear(rgb, height, width, top=0, left=0):
    """Resize the image to height x width and return the 224 x 224 crop at (top, left)."""
    result = rgb.astype(float)
    for target_size, offset in ((height, top), (width, left)):
        coords = np.clip(
            (np.arange(offset, offset + 224) + 0.5) * len(result) / target_size - 0.5,
            0,
            len(result) - 1,
        )
        weight = (coords % 1)[:, None, None]
        result = (
            result[coords.astype(int)] * (1 - weight)
            + result[np.ceil(coords).astype(int)] * weight
        ).swapaxes(0, 1)
    return result


def normalize_pixels(pixels):
    return (pixels / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]


def centre_crop(rgb):
    height, width = (256 * length // min(rgb.shape[:2]) for length in rgb.shape[:2])
    return (
        normalize_pixels(
            resize_bilinear(
                rgb, height, width, round((height - 224) / 2), round((width - 224) / 2)
            )
        ),
        width,
        height,
    )


def cell_means(pixels):
    return (
        pixels.reshape(4, 56, -1).sum(axis=1).reshape(4, 4, 56, 3).sum(axis=2) / 56**2
    )


@cache
def classifier_input(content):
    return cell_means(resize_nearest(picture(content))).ravel() / 127.5 - 1


def layer(dataset, name):
    return sorted(
        (row for row in dataset.rows("model_weights") if row["layer"] == name),
        key=lambda row: row["unit"],
    )


def linear_outputs(units, vector):
    return [
        unit["bias"] + math.sumprod(unit["weights"], map(float, vector))
        for unit in units
    ]


def rank_classes(units, vector):
    logits = linear_outputs(units, vector)
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    ranked_labels = sorted(range(len(units)), key=lambda label: -logits[label])
    return [
        (label, units[label]["title"], exp_logits[label] / sum(exp_logits))
        for label in ranked_labels
    ]


def is_valid_vector(vector):
    return (
        vector is not None
        and len(vector) == 128
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def plan_score(totals, targets):
    return (np.abs(np.subtract(totals, targets)) / np.maximum(1, targets) * 100) @ [
        3,
        2,
        1,
        1,
    ]


def _lowercase_file_name(generation):
    return generation["image_path"].split("/")[-1].lower()


def _is_generic(generation, text, pattern):
    return bool(re.search(pattern, text.lower())) and not re.search(
        "turkey|pork|shrimp", _lowercase_file_name(generation)
    )


def _find_template(generation, templates):
    return next(
        (
            text
            for keyword, text in templates
            if keyword in _lowercase_file_name(generation)
        ),
        None,
    )


def restructure_generation(generation, templates):
    section_lines = {marker: [] for marker in (None, *MARKERS)}
    section = None
    for line in map(str.strip, dict.fromkeys(generation["text"].split("\n"))):
        marker = next(filter(line.startswith, MARKERS), None)
        if line and not _is_generic(generation, line, "baking sheet"):
            section = marker if marker in MARKERS[1:] else section
            section_lines[marker or section].append(
                line.replace(marker, "").strip() if marker else line
            )
    titles, ingredients, instructions = (section_lines[marker] for marker in MARKERS)
    matches = (
        match
        for line in ingredients
        for match in re.finditer(r"'([^']*)'|\b([\w\s,-]+)(?=\s*,|\s*$)", line)
    )
    distinct_ingredients = dict.fromkeys(
        filter(None, (match[2].strip() if match[2] else match[1] for match in matches))
    )
    template = _find_template(generation, templates)
    return format_recipe_text(
        {
            "title": (
                template.split("\n")[0][7:]
                if template
                else next((t for t in titles if t != "Unknown"), "Unknown")
            ),
            "ingredients": ", ".join(distinct_ingredients) or "None",
            "instructions": (
                " ".join(filter(None, instructions)) if instructions else "None"
            ),
        }
    )


def repaired(generation, templates):
    """Return ``(used_fallback, recipe_text)``, falling back to a template if the text is null or generic."""
    recipe = (
        None
        if generation["text"] is None
        else restructure_generation(generation, templates)
    )
    if recipe is None or _is_generic(generation, recipe, "baking sheet|preheat oven"):
        return True, "[SIMULATED]\n" + (
            _find_template(generation, templates) or dict(templates)["default"]
        )
    return False, recipe


def titled(generation):
    text = generation["text"]
    if text is None or text.lstrip().startswith("TITLE:"):
        return text
    file_name = generation["image_path"].split("/")[-1]
    file_stem = file_name.rpartition(".")[0]
    return f"TITLE: {(file_stem if file_stem.strip('.') else file_name).replace('_', ' ').title()}\n{text}"


def block(generation, recipe):
    return f"Image: {generation['image_path']}\nRecipe:\n{recipe}\n" + "-" * 50


def is_malformed(text):
    return not all(marker in (text or "") for marker in MARKERS)


def words(text):
    return re.findall(r"\w+|\S", text.lower())


@cache
def bleu(generated, truth):
    generated, truth = words(generated), words(truth)
    if not set(generated) & set(truth):
        return 0.0
    log_precisions = []
    for n in range(1, 5):
        hyp_ngrams, ref_ngrams = (
            Counter(zip(*(tokens[start:] for start in range(n))))
            for tokens in (generated, truth)
        )
        log_precisions.append(
            math.log(
                ((hyp_ngrams & ref_ngrams).total() or 0.1) / max(1, hyp_ngrams.total())
            )
        )
    return math.exp(sum(log_precisions) / 4 + min(0, 1 - len(truth) / len(generated)))


@cache
def rouge(generated, truth):
    hypothesis, reference = (
        [stem(w) if len(w) > 3 else w for w in re.findall("[a-z0-9]+", t.lower())]
        for t in (generated, truth)
    )
    lcs_row = [0] * (len(reference) + 1)
    for hyp_token in hypothesis:
        prev_row, lcs_row = lcs_row, [0]
        for index, ref_token in enumerate(reference):
            lcs_row.append(
                prev_row[index] + 1
                if hyp_token == ref_token
                else max(lcs_row[-1], prev_row[index + 1])
            )
    score = (
        2 * lcs_row[-1] / (len(hypothesis) + len(reference))
        if hypothesis and reference
        else 0.0
    )
    return {
        "generated_tokens": len(hypothesis),
        "true_tokens": len(reference),
        "common_tokens": lcs_row[-1],
        "score": score,
    }


@cache
def meteor(generated, truth, synonyms):
    hypothesis = words(generated)
    reference = words(truth)
    alignment = {}
    stems = {
        word: stem(word) if len(word) > 2 else word for word in hypothesis + reference
    }
    unmatched = list(reversed(range(len(reference))))
    for is_match in (
        str.__eq__,
        lambda a, b: stems[a] == stems[b],
        lambda a, b: (a, b) in synonyms or (b, a) in synonyms,
    ):
        for hyp_index in reversed(range(len(hypothesis))):
            ref_index = (
                None
                if hyp_index in alignment
                else next(
                    (
                        j
                        for j in unmatched
                        if is_match(hypothesis[hyp_index], reference[j])
                    ),
                    None,
                )
            )
            if ref_index is not None:
                alignment[hyp_index] = ref_index
                unmatched.remove(ref_index)
    if not alignment:
        return {"matches": 0, "chunks": 0, "score": 0.0}
    pairs = sorted(alignment.items())
    chunks = 1 + sum(
        curr != (prev[0] + 1, prev[1] + 1) for prev, curr in zip(pairs, pairs[1:])
    )
    precision = len(alignment) / len(hypothesis)
    recall = len(alignment) / len(reference)
    score = (
        precision
        * recall
        / (0.9 * precision + 0.1 * recall)
        * (1 - 0.5 * (chunks / len(alignment)) ** 3)
    )
    return {"matches": len(alignment), "chunks": chunks, "score": score}
