"""Lines with personal data in spellings that plain patterns miss, and lines with numbers that only look like it.

All of it is made up: the model of ``span_model`` learns from these lines.  In a format, every ``#`` stands for a
random digit and ``<name>`` for a word made of random syllables; ``{}`` in a line is where the data goes."""

from __future__ import annotations

import random

from vidtally.llm.plain_patterns import passes_luhn

PHONES = ["(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "0## #######", "0### ######", "0##/#######", "00## ## #######",
          "00## ### ### ###", "0# ## ## ## ##", "(0##) ### ####", "0##-#######", "(##) ####-####"]
ADDRESSES = ["<name> at <name> dot com", "<name> dot <name> at <name> dot org", "<name>(at)<name>.de", "<name> (at) <name> (dot) com",
             "<name>[at]<name>[dot]net", "<name>.<name>[at]<name>.com", "<name> @ <name>.com", "<name>_<name> at <name> dot <name> dot fr",
             "<name>## [at] <name>.es", "<name>-<name> (at) <name>-<name>.com"]
HOSTS = ["10[.]#.#.##", "1##[.]##[.]##[.]1##", "1#.##.#[.]1##", "1##[.]1#.2#.##"]
CARDS = ["####.####.####.####", "#### #### #### #### 0#/2#", "####/####/####/####", "#### #### #### #### ###", "####-####-####-#### 1#/2#",
         "####-####-####-#### ###"]
NOTHING = ["20##-0#-1# 1#:##", "1#.0#.20##", "0#/1#/20##", "# ### ###", "## ### ###", "1 ### ### ###", "978-#-##-######-#", "978##########", "################",
           "#### #### #### ####", "####-####", "19##-20##", "#.#.##", "##.####, #.####", "#######", "########", "##########", "1#.1#.20## - 1#.1#.20##",
           "### ### ### ### ### ### ###", "## ## ## ## ## ## ## ## ##", "#### #### #### #### #### ####", "#.### #.### #.###", "###.###.###", "20## 20## 20##",
           "at <name>.com", "at <name>. <name>", "<name> at <name>.<name>", "the <name> at <name>.com", "<name> at 1#.##", "<name> @ <name>",
           "<name> at <name>", "a dot on the <name>", "####-##-## / ####-##-##", "######-######", "12 34 56 78 90 12 34 56"]
CUES = {"phone": ["call", "phone:", "Tel.", "fax", "telefono", "Telefon", "mobile", "Tel:"], "email": ["write to", "mail:", "e-mail", "contact"],
        "ip": ["host", "server", "IP", "from address"], "card": ["card", "Visa", "paid with card", "tarjeta"]}


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("bdfglmnprstvz") + rng.choice("aeiou") + rng.choice(["", "", "n", "r", "s"]) for _ in range(rng.randint(1, 3)))


def _filled(rng: random.Random, form: str) -> str:
    while "<name>" in form:
        form = form.replace("<name>", _word(rng), 1)
    return "".join(str(rng.randint(0, 9)) if c == "#" else c for c in form)


def _card(rng: random.Random, form: str) -> tuple[str, int]:
    """A card number with a right check digit, maybe with more digits behind it; and the number's length."""
    end = [k for k, c in enumerate(form) if c == "#"][15] + 1
    while True:
        text = "4" + _filled(rng, form)[1:]
        if passes_luhn("".join(c for c in text[:end] if c.isdigit())):
            return text, end


def examples(n: int, seed: int, held_out: bool = False) -> list[tuple[str, tuple[int, int, str] | None]]:
    """``n`` lines, each with the place and kind of what is personal in it.

    Every third format of a kind is kept for the held-out lines and never learnt from."""
    rng, found = random.Random(seed), []
    for _ in range(n):
        kind = rng.choice(["phone", "phone", "email", "ip", "card", "", "", "", ""])
        forms = {"phone": PHONES, "email": ADDRESSES, "ip": HOSTS, "card": CARDS, "": NOTHING}[kind]
        form = rng.choice([f for k, f in enumerate(forms) if (k % 3 == 2) == held_out])
        text, end = _card(rng, form) if kind == "card" else (_filled(rng, form), None)
        before = " ".join(_word(rng) for _ in range(rng.randint(0, 4)))
        if kind and rng.random() < 0.5:
            before = f"{before} {rng.choice(CUES[kind])}".strip()
        elif kind == "email":
            before += "," * bool(before)  # without a sign of where it begins, a written-out address could begin anywhere
        start = len(before) + bool(before)
        after = rng.choice(["", ".", ",", " " + _word(rng), ". " + _word(rng), " or " + _word(rng)])
        found.append((f"{before} {text}".strip() + after, (start, start + (end or len(text)), kind) if kind else None))
    return found
