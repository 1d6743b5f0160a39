import numpy as np
import pytest

from stockpot.cli import main
from stockpot.functions.png import decode_png
from stockpot.jobs import discover_jobs
from stockpot.sources.recipe_csv import read_recipe_csv
from stockpot.sources.tables import Tables
from stockpot.storage import Store
from tests.files import noise, png, zipped
from tests.support import index_by, collect_rows


@pytest.fixture
def run(spark, capsys):
    def run(*args, status=0):
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run


def test_list_prints_every_job_with_description(run):
    assert [
        line.split()[0] for line in run("list").splitlines() if len(line.split()) > 4
    ] == sorted(discover_jobs())


def test_run_saves_job_output(run, spark, tiny, output):
    assert "sea salt" in run(
        "run", "top_ingredients", "--data", tiny.dir, "--output", output
    )
    assert Store(spark, output).load("top_ingredients").count() == 25
    assert "takes no model_dir" in run(
        "run", "top_ingredients", "--model", output, status=1
    )


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        (
            ["pantry", "Salt", "oil", "leek", "rice"],
            "You have all the ingredients needed!",
        ),
        (["similar_title", "red", "soup"], "Target Recipe: red soup"),
        (["time", "nothing"], "No recipe found for 'nothing'."),
        (["time", "brûlée"], " minutes in all, with "),
        (["meal", 1800, 90, 200, 60], "Totals against targets:"),
    ],
)
def test_ask_prints_report(run, odd, question, answer):
    assert answer in run("ask", *question, "--data", odd.dir)


class EchoGenerator:
    """Stub text generator that echoes its preset's settings."""

    def write(self, tensor, preset, seed):
        return f"{preset.prompt} {preset.beams} {preset.top_p}", []


@pytest.mark.parametrize(
    ("job", "settings", "column", "greatest"),
    [
        ("similar_by_ingredients", ["top_n=5"], "place", 5),
        ("plan_meals", ["attempts=1"], "attempt", 1),
        ("select_diverse", ["picks=3"], "slot", 3),
        ("sample_exact", ["share=0/7"], "sample_size", 0),
    ],
)
def test_run_passes_settings_to_job(
    run, spark, tiny, output, job, settings, column, greatest
):
    run(
        "run",
        job,
        "--data",
        tiny.dir,
        "--output",
        output,
        *(f"--set={setting}" for setting in settings),
    )
    assert Store(spark, output).load(job).agg({column: "max"}).first()[0] == greatest


def test_incomplete_pantry_error_lists_ingredient_options(run, odd):
    assert "out of: salt, oil" in run(
        "ask", "pantry", "salt", "--data", odd.dir, status=1
    )


def write_jpeg(spark, source, target):
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(image_io.read(java_file(str(source))), "jpg", java_file(str(target)))


def test_import_loads_files_into_tables(run, spark, tmp_path):
    image_dir = tmp_path / "my pictures"
    data_dir = tmp_path / "tables"
    (image_dir / "a+b").mkdir(parents=True)
    (image_dir / "a+b/crème 100%.png").write_bytes(png(noise(1, channels=4), 6))
    (image_dir / "red.png").write_bytes(png(np.full((16, 16, 3), (200, 40, 10))))
    write_jpeg(spark, image_dir / "red.png", image_dir / "red.jpg")
    (image_dir / "._red.png").write_bytes(b"")
    (image_dir / "_red.jpg").write_bytes((image_dir / "red.jpg").read_bytes())
    (tmp_path / "one.zip").write_bytes(zipped([("a.txt", b"a")]))
    csv_path = tmp_path / "recipes.csv"
    csv_path.write_text(
        ', Title ,Ingredients,Instructions,image_file,Fat\n0,"A ""pie""",NA,"Mix.\nBake.",red,2.5\n1,Short\n'
    )
    source_args = [
        "--recipes",
        csv_path,
        "--recipe-files",
        csv_path,
        "--image-files",
        image_dir,
        "--image-archives",
        tmp_path / "one.zip",
    ]
    run("import", "--data", data_dir, *source_args)

    tables = Tables(spark, data_dir)
    assert sorted(
        tables.read("recipes")
        .select("recipe_id", "title", "ingredients", "instructions", "fat")
        .collect()
    ) == [
        (1, 'A "pie"', None, "Mix.\nBake.", 2.5),
        (2, "Short", None, None, None),
    ]
    files = index_by(collect_rows(tables.read("image_files")), "path")
    assert np.array_equal(
        decode_png(files["a+b/crème 100%.png"]["content"]),
        noise(1, channels=4)[..., :3],
    )
    assert np.allclose(decode_png(files["red.jpg"]["content"]), (200, 40, 10), atol=4)
    assert (files["._red.png"]["content"], files["_red.jpg"]["content"]) == (
        b"",
        files["red.jpg"]["content"],
    )
    assert tables.read("image_archives").select(
        "archive_id", "archive_name"
    ).collect() == [(1, "one.zip")]
    assert tables.read("recipe_files").first().content == csv_path.read_bytes()
    assert "already exists" in run(
        "import", "--data", data_dir, "--recipes", csv_path, status=1
    )


def test_imports_csv_and_archive_as_corpus_and_archive_as_table(
    run, spark, tmp_path, output
):
    csv_path = tmp_path / "recipes.csv"
    archive_path = tmp_path / "pictures.zip"
    csv_path.write_text(
        "Title,Ingredients,Instructions,Image_Name\nPie,,,pie\nSoup,,,soup\n"
    )
    archive_path.write_bytes(zipped([("dishes/Pie.png", png(noise(0)))]))
    assert "Imported 2 records, 1 of them with a picture" in run(
        "import-corpus", csv_path, archive_path, "--data", output
    )
    run("import", "--data", output, "--image-files", archive_path)
    (row,) = Tables(spark, output).read("image_files").collect()
    assert (row.path, row.content) == (
        "dishes/Pie.png",
        png(noise(0)),
    ) and row.modified_at


def test_malformed_csv_records_raise_unless_lenient(spark, tmp_path):
    csv_path = tmp_path / "recipes.csv"
    csv_path.write_bytes(
        b"Title,Ingredients,Instructions,Image_Name\nLong,b,c,d,\nCaf\xe9,b\n"
    )
    with pytest.raises(ValueError, match="more fields"):
        read_recipe_csv(spark, str(csv_path))
    assert read_recipe_csv(spark, str(csv_path), lenient=True).select(
        "recipe_id", "title"
    ).collect() == [(2, "Café")]
    csv_path.write_text("Title,Instructions\n")
    with pytest.raises(ValueError, match="lacks Ingredients, Image_Name"):
        read_recipe_csv(spark, str(csv_path))


def test_csv_files_are_read_in_name_order_and_require_matching_headers(spark, tmp_path):
    for name in "ba":
        (tmp_path / f"{name}.csv").write_text(
            f"Title,Ingredients,Instructions,Image_Name\n{name}\n", "utf-8-sig"
        )
    assert [
        row.title for row in sorted(read_recipe_csv(spark, str(tmp_path)).collect())
    ] == ["a", "b"]
    (tmp_path / "c.csv").write_text("Image_Name,Title,Ingredients,Instructions\nc\n")
    with pytest.raises(ValueError, match="different headers"):
        read_recipe_csv(spark, str(tmp_path))
