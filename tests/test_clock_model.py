"""Clock parsing and printing against a plain Python model, on many random times."""

import random
import re

from logspan.functions.times import format_time_of_day, parse_time_of_day

_VALID = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{0,9}))?)?")


def model_parse(text: str):
    m = _VALID.fullmatch(text)
    if not m or "\n" in text:
        return None
    h, mi, s, f = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0), (m.group(4) or "")
    return ((h * 60 + mi) * 60 + s) * 10**9 + int(f.ljust(9, "0"))


def model_print(ns: int) -> str:
    secs, frac = divmod(ns, 10**9)
    h, rest = divmod(secs, 3600)
    m, s = divmod(rest, 60)
    if s == 0 and frac == 0:
        return f"{h:02d}:{m:02d}"
    if frac == 0:
        return f"{h:02d}:{m:02d}:{s:02d}"
    if frac % 10**6 == 0:
        return f"{h:02d}:{m:02d}:{s:02d}.{frac // 10**6:03d}"
    if frac % 10**3 == 0:
        return f"{h:02d}:{m:02d}:{s:02d}.{frac // 10**3:06d}"
    return f"{h:02d}:{m:02d}:{s:02d}.{frac:09d}"


def random_text(rnd: random.Random) -> str:
    h = rnd.choice([rnd.randint(0, 23), rnd.randint(0, 30)])
    m, s = rnd.randint(0, 61), rnd.randint(0, 61)
    hh = f"{h:02d}" if rnd.random() < 0.9 else str(h)
    form = rnd.randint(0, 3)
    text = f"{hh}:{m:02d}"
    if form >= 1:
        text += f":{s:02d}"
    if form >= 2:
        text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 10)))
    if rnd.random() < 0.05:
        text = rnd.choice([" ", "x", "\r"]) + text if rnd.random() < 0.5 else text + rnd.choice([" ", "x", "\r"])
    return text


def test_parse_matches_model(spark):
    rnd = random.Random(3)
    texts = [random_text(rnd) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time_of_day("t")).collect()]
    assert got == [model_parse(t) for t in texts]


def test_print_matches_model(spark):
    rnd = random.Random(4)
    values = [rnd.choice([rnd.randrange(86_400) * 10**9, rnd.randrange(86_400 * 1000) * 10**6,
                          rnd.randrange(86_400 * 10**6) * 10**3, rnd.randrange(86_400 * 10**9)]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(format_time_of_day("v")).collect()]
    assert got == [model_print(v) for v in values]
    back = [r[0] for r in df.select(parse_time_of_day(format_time_of_day("v"))).collect()]
    assert back == values
