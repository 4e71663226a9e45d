import os

from lintel.llm.__main__ import main
from lintel.llm.queries import TOKENIZER_MODEL_FILE
from tests.llm.corpus import DOCS_SCHEMA, generate_text
from tests.support import collect_sorted_rows


def test_cli_commands_can_be_chained(spark, table, tmp_path, capsys):
    def run_command(command):
        main(command.replace("@", f"{tmp_path}/").split(), spark)

    texts = [
        generate_text(i, 60).replace(" ", " | " if i % 2 else " ") for i in range(40)
    ]
    table(DOCS_SCHEMA, enumerate(texts)).write.parquet(f"{tmp_path}/docs")
    table("item_id long, text string", [(0, texts[0])]).write.parquet(
        f"{tmp_path}/items"
    )
    labels_df = table("doc_id long, quality int", [(i, 1 - i % 2) for i in range(30)])
    labels_df.write.parquet(f"{tmp_path}/labels")

    run_command("decontaminate @docs @items @clean")
    run_command(
        f"encode @clean {os.environ['TOKENIZER_DIR']}/{TOKENIZER_MODEL_FILE} @encoded"
    )
    run_command("shard @encoded 2 @shards")
    shards_df = spark.read.parquet(f"{tmp_path}/shards").where("size(token_ids) > 60")
    assert collect_sorted_rows(shards_df, "doc_id") == [(i,) for i in range(1, 40)]

    run_command("score-quality @docs @labels @scores")
    assert " if " in capsys.readouterr().out
    high_quality_df = spark.read.parquet(f"{tmp_path}/scores").where("score > 0.5")
    assert collect_sorted_rows(high_quality_df, "doc_id") == [
        (i,) for i in range(0, 40, 2)
    ]

    run_command("apply-model @docs @scores/_model.json @again")
    scored_df, rescored_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("scores", "again")
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(scored_df)
