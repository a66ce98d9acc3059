"""The line-level forms agree with the token-array forms and with a plain model of String.split."""

import random
import re



from logspan.functions.text import (
    DEFAULT_LEVEL_REGEX,
    first_token,
    first_token_of_line,
    hit_levels,
    hit_levels_of_line,
    payload,
    payload_of_line,
    tokenize,
)


def java_split(line: str, ch: str) -> list[str]:
    if ch not in line:
        return [line]
    parts = line.split(ch)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_levels(tokens: list[str]) -> list[str]:
    out = []
    for t in tokens:
        m = re.search(DEFAULT_LEVEL_REGEX, t)
        if m:
            out.append(m.group(0))
    return out


def random_lines(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    # Made-up fragments: level words inside and around tokens, spaces, tabs and carriage returns.
    pieces = ["INFO", "WARN", "ERROR", "DEBUG", "xERRORx", "WARNthenERROR", "INF", "error", "a", "é", "\t", "\r", "", " ", "  "]
    return ["".join(rnd.choice(pieces) + rnd.choice(["", " ", " ", "  "]) for _ in range(rnd.randint(0, 8))) for _ in range(n)]


def test_fast_and_token_forms_agree(spark):
    lines = random_lines(600, 11) + ["", " ", "   ", "INFO", " INFO ", "x  INFO"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    toks = tokenize("line", " ")
    rows = df.select(
        "line",
        toks.alias("tokens"),
        first_token(toks).alias("first_t"),
        first_token_of_line("line", " ").alias("first_f"),
        payload(toks).alias("pay_t"),
        payload_of_line("line", " ").alias("pay_f"),
        hit_levels(toks).alias("lv_t"),
        hit_levels_of_line("line", " ", DEFAULT_LEVEL_REGEX).alias("lv_f"),
    ).collect()
    for r in rows:
        model = java_split(r["line"], " ")
        assert r["tokens"] == model, r["line"]
        assert r["first_t"] == r["first_f"] == (model[0] if model else None), r["line"]
        assert r["pay_t"] == r["pay_f"] == (model[-1] if model else None), r["line"]
        assert r["lv_t"] == r["lv_f"] == model_levels(model), r["line"]


def test_regex_delimiter_tokens_follow_split_model(spark):
    lines = random_lines(300, 5)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(tokenize("line", " +")).collect()]
    for line, toks in zip(lines, got):
        if not re.search(" +", line):
            want = [line]
        else:
            want = re.split(" +", line)
            while want and want[-1] == "":
                want.pop()
        assert toks == want, line
