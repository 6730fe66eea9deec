"""A small synthetic dataset covering the edge cases that the table contracts allow.

Most columns are skewed, with one value in a third of the rows. Timestamps tie and span a DST
transition, ids are sparse and can be negative, rows are duplicated, and ledger rows share names and
reference each other's paths.
"""

import random
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

from tests.support import write_dataset, zip_bytes

SAFE_NAMES = [
    *(
        "Descargar",
        "descargar",
        "a.ZIP",
        "_a.zip",
        ".b.zip",
        "c d.zip",
        "e[1].zip",
        "f.gz",
    ),
    *(
        "ñ%.zip",
        "n\u0303%.zip",
        "📦 資料.zip",
        "two\nlines",
        'say "x", y',
        "Anexo: 1",
        "m_4.zip",
    ),
    *("x" * 255, "...", "*", "a.zip\n."),
    *(
        f"{letters}{number}.zip"
        for letters in ("ma", "mb", "MA")
        for number in range(14)
    ),
]
UNSAFE_NAMES = [
    "",
    ".",
    "..",
    "../up.zip",
    "/abs",
    "a/b.zip",
    "a\\b",
    "n\0l",
    "y" * 256,
    "ñ" * 128,
]
STATUSES = [
    "staged",
    "uploaded",
    "uploaded",
    "missing",
    "error",
    "STAGED",
    "staged ",
    "",
    None,
]
SITES = ["http://big.example", "https://B.example:8080", "http://c.example"]
PREFIXES = [
    "ma1",
    "m\\_",
    "m\\b",
    "M",
    "%.gz",
    "_ 資料",
    "ñ\\",
    "two_l",
    "e[",
    "zz",
    " ",
    "ma1",
]
CONTENTS = [
    zip_bytes(("a.csv", b"1,2\n")),
    zip_bytes(("d/", b""), ("d/ñ.txt", b"text"), ("empty", b"")),
    zip_bytes(),
    zip_bytes(("a.csv", b"1,2\n")).replace(b"1,2", b"1,3"),
    *(b"", b"P", b"PK cut", bytes(range(256))),
    *(f"file {number}".encode() for number in range(8)),
]
# DST starts in New York on 2024-03-10, when clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 4, 2, 30)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    names = SAFE_NAMES + UNSAFE_NAMES
    known_names = [names[0], *rng.sample(names, len(names) * 2 // 3)]
    pages = [f"{site}/list{number}.htm" for site in SITES for number in range(3)]
    paths = [f"f{number}" for number in range(25)] + [
        page.rpartition("/")[2] for page in pages
    ]
    urls = [f"{site}/f{number}" for site in SITES for number in range(25)] + [
        "httpdocs/x",
        "",
    ]

    def pick_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_replace(value, replacement=None):
        return replacement if rng.random() < 0.15 else value

    def make_timestamp():
        return START + timedelta(
            hours=rng.choice([0, 0, 5, 21]),
            microseconds=rng.choice([0, 0, 1, 999999]),
            days=pick_skewed([6, 0, 1, 2, 5, 7, 11, 12, 19]),
        )

    def sample_ids(count):
        return rng.sample(
            [*range(-count, 2 * count), *range(2**40, 2**40 + count)], count
        )

    def duplicate_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_anchor():
        path = pick_skewed(paths)
        href = rng.choice(
            [
                path,
                f"\\{path}",
                f"/{path}",
                f"{pick_skewed(SITES)}/{path}",
                "",
                f" {path}",
            ]
        )
        label = escape(pick_skewed(names)).replace("&#x27;", "&#39;")
        return rng.choice(
            [
                f'<a href="{href}">{label}</a>',
                f"<A class=x HREF='{href}'>&nbsp;<b>{label}</b>\x1f\n</A>",
                f'<li><a title="a > b" href="first" href="{href}">{label}<!-- <a> --></li>after',
                f'<a name="top">{label}</a><script>"<a href=x>no</a>"</script>',
            ]
        )

    def make_html():
        padding = "<a></a>" * 995 if rng.random() < 0.1 else ""
        return f"<body>{padding}{''.join(make_anchor() for _ in range(rng.randrange(12)))}</body>"

    def make_response(url, content_type, body):
        status = maybe_replace(
            200, rng.choice([None, 301, 399, 400, 499, 500, 599, 600])
        )
        error = maybe_replace(None, rng.choice(["timeout", "", None]))
        return (
            url,
            status,
            content_type,
            maybe_replace(body),
            error,
            rng.choice([None, pick_skewed(urls)]),
        )

    def make_ledger_row(row_id):
        name = pick_skewed(known_names)
        status = pick_skewed(STATUSES)
        wrong_path = rng.choice(
            [None, "", f"staging2/{name}", f"staging/{rng.choice(names)}"]
        )
        path = maybe_replace(
            maybe_replace(f"staging/{name}", wrong_path),
            f"staging/{pick_skewed(names)}",
        )
        key = f"raw/{name}" if status == "uploaded" else None
        key = maybe_replace(
            key,
            rng.choice([None, "../out", f"old/{name}", f"raw/{pick_skewed(names)}"]),
        )
        return row_id, name, pick_skewed(urls), make_timestamp(), status, path, key

    def generate_links(scrape_id):
        page = pick_skewed(pages)
        scraped_at = make_timestamp()
        # Use only a few seeds per page so that consecutive scrapes are often identical.
        listing_rng = random.Random(f"{seed} {page} {rng.randrange(4)}")
        for link_id in listing_rng.sample([-1, 0, *range(1, 14), 1000, 1001, 1002], 9):
            name = listing_rng.choice([names[0], *listing_rng.sample(names, 2)])
            url = listing_rng.choice(
                [urls[0], listing_rng.choice(urls), *[urls[names.index(name)]] * 3]
            )
            yield scrape_id, link_id, name, url, page.split("/")[2], page, scraped_at

    def make_attempt(attempt_id):
        step = rng.choice(["page", "download", "download", "upload", "Upload"])
        host = maybe_replace(
            pick_skewed(["big.example", "BIG.example", "c.example", ""])
        )
        metrics = (
            maybe_replace(200),
            maybe_replace(rng.randrange(900)),
            maybe_replace(rng.randrange(900)),
        )
        error = rng.choice([None] * 4 + ["http", "timeout", "not_found", ""])
        return (
            attempt_id,
            make_timestamp(),
            step,
            host,
            maybe_replace(pick_skewed(names)),
            pick_skewed(urls),
            *metrics,
            error,
        )

    def make_files(prefix):
        file_names = [SAFE_NAMES[0], *rng.sample(SAFE_NAMES[1:], 45)]
        default_content = {
            name: CONTENTS[names.index(name) % len(CONTENTS)] for name in file_names
        }
        return [
            (
                f"{prefix}/{name}",
                maybe_replace(default_content[name], pick_skewed(CONTENTS)),
            )
            for name in file_names
        ]

    def pick_position():
        return rng.choice([None, None, rng.randrange(12), 1003])

    def make_export_row(row_id, name):
        return row_id, name, maybe_replace(2**62 - row_id, rng.choice([None, -1]))

    export_names = [
        *names,
        None,
        " pad ",
        "a\rb",
        "a\r\nb",
        '"',
        '\\",',
        "#1",
        "id,name,value\n",
    ]
    return write_dataset(
        folder,
        watch_list=[
            (
                n,
                pick_skewed([*pages, "gone"]),
                maybe_replace(None, SITES[2]),
                pick_position(),
                pick_position(),
            )
            for n in sample_ids(20)
        ],
        pages=[
            (
                n,
                maybe_replace(pick_skewed([*pages, "no scheme"])),
                maybe_replace(make_html()),
            )
            for n in sample_ids(20)
        ],
        page_captures=duplicate_and_shuffle(
            [
                (
                    n,
                    pick_skewed(pages),
                    maybe_replace(make_html(), rng.choice([None, ""])),
                    make_timestamp(),
                )
                for n in sample_ids(40)
            ]
        ),
        link_feed=duplicate_and_shuffle(
            [link for n in sample_ids(70) for link in generate_links(n)]
        ),
        web_responses=[
            *(
                make_response(
                    url, maybe_replace("application/zip"), pick_skewed(CONTENTS)
                )
                for url in urls[:-8]
            ),
            *(
                make_response(page, "Text/HTML; charset=utf-8", make_html().encode())
                for page in pages
            ),
        ],
        file_ledger=[make_ledger_row(n) for n in sample_ids(110)],
        status_updates=duplicate_and_shuffle(
            [
                (
                    n,
                    pick_skewed(names),
                    rng.choice(STATUSES[:-1]),
                    rng.choice([None, "raw/x"]),
                    make_timestamp(),
                )
                for n in sample_ids(200)
            ]
        ),
        staging_files=[
            (path, maybe_replace(content), make_timestamp())
            for path, content in make_files("staging")
        ],
        lake_objects=[
            (key, content, make_timestamp())
            for key, content in make_files("raw") + make_files("old")
        ],
        transfer_log=duplicate_and_shuffle([make_attempt(n) for n in sample_ids(500)]),
        publish_rules=list(
            zip(sample_ids(len(PREFIXES) + 1), [*PREFIXES, None], strict=True)
        ),
        export_rows=duplicate_and_shuffle(
            [make_export_row(*id_and_name) for id_and_name in enumerate(export_names)]
        ),
    )
