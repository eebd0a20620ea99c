"""Dockerfile and requirements extraction on hand-written files, and the snapshot rules."""

from __future__ import annotations

import datetime as dt

from pkgweave.operators import dockerfile as dk
from pkgweave.operators import requirements as rq
from pkgweave.sources import manifests as mf

BASE = "https://raw.codehost.test/o/r/main"


def files(spark, kind, texts):
    rows = [(f"{BASE}/{i}/{'Dockerfile' if kind == 'Dockerfile' else 'requirements.txt'}", kind, t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "url string, kind string, text string")


def docker_mentions(spark, text, prefixes=None):
    instr = dk.instructions(files(spark, "Dockerfile", [text]))
    x = dk.expand_variables(dk.run_commands(instr), dk.env_bindings(instr))
    apt = dk.apt_mentions(x) if prefixes is None else dk.apt_mentions(x, prefixes[0])
    pip = dk.pip_mentions(x) if prefixes is None else dk.pip_mentions(x, prefixes[1])
    rows = apt.unionByName(pip).collect()
    return sorted((r["system"], r["kind"], r["name"], r["pos"]) for r in rows)


def names(ms):
    return [(s, k, n) for s, k, n, _ in ms]


def test_split_instructions_continuations_comments_heredoc():
    text = ("FROM x\n# c\nRUN a \\\n  # inside\n  b\nENV A=1\nRUN <<EOF\nRUN not-an-instruction\nEOF\n"
            "run  lower   case  \nARG Z\n")
    got = dk.split_instructions(text)
    assert got == [(2, "RUN", "a    b", None), (3, "ENV", "A=1", None), (4, "RUN", "<<EOF", "heredoc"),
                   (5, "RUN", "lower   case", None)]


def test_apt_and_pip_cases(spark):
    assert names(docker_mentions(spark, "RUN apt-get update && apt-get install -y gcc=4:6.3 curl")) == [
        ("apt", "package", "curl"), ("apt", "package", "gcc")]
    assert names(docker_mentions(
        spark, "RUN apt-get update > /dev/null && apt-get install -o Dpkg::Options::=x -t sid git")) == [
        ("apt", "package", "git")]
    assert names(docker_mentions(spark, "ENV V=3.6\nRUN apt-get install python${V}-dev")) == [
        ("apt", "package", "python3.6-dev")]
    assert names(docker_mentions(spark, "ENV P a b\nRUN pip install $P\nENV P c\nRUN pip install ${P}")) == [
        ("pip", "package", "a"), ("pip", "package", "b"), ("pip", "package", "c")]
    assert names(docker_mentions(spark, "RUN pip install $UNSET flask==$UNSET")) == [("pip", "package", "flask")]
    assert docker_mentions(spark, "ENV P=a${P}\nRUN pip install x${P}") == []
    assert docker_mentions(spark, "RUN sudo pip install a && pip3 install b") == []
    assert names(docker_mentions(
        spark, "RUN pip install -q -i https://example.com/simple six!=1.0 . gitpython")) == [
        ("pip", "package", "gitpython"), ("pip", "package", "six")]
    assert names(docker_mentions(
        spark, "RUN pip install -r /req/base.txt -e git+https://example.com/a.git")) == [
        ("pip", "include", "/req/base.txt"), ("pip", "vcs", "git+https://example.com/a.git")]
    assert docker_mentions(spark, "FROM python:3") == []


def test_broad_prefixes(spark):
    got = docker_mentions(spark, "RUN sudo pip install a && pip3 install b && python -m pip install 'c<2'",
                          (dk.BROAD_APT_PREFIXES, dk.BROAD_PIP_PREFIXES))
    assert got == [("pip", "package", "a", 1), ("pip", "package", "b", 2), ("pip", "package", "c", 3)]


def test_commands_quotes_redirections_substitution(spark):
    instr = dk.instructions(files(spark, "Dockerfile", [
        "RUN if true; then echo \"a b\" 2>/dev/null > out; fi | tee x\nRUN echo $(date)"]))
    rows = sorted((r["instr_no"], r["cmd_no"], r["words"], r["error"])
                  for r in dk.run_commands(instr).collect())
    assert rows == [(1, 1, ["if", "true"], None), (1, 2, ["echo", "a b"], None), (1, 3, ["fi"], None),
                    (1, 4, ["tee", "x"], None), (2, 1, [], "substitution")]


def test_env_bindings_forms(spark):
    instr = dk.instructions(files(spark, "Dockerfile", [
        "ENV A=1 B=\"x y\" C='z'\nENV PATH /usr/bin  more\nENV Q \"quoted value\""]))
    got = sorted((r["instr_no"], r["pos"], r["name"], r["value"]) for r in dk.env_bindings(instr).collect())
    assert got == [(1, 1, "A", "1"), (1, 2, "B", "x y"), (1, 3, "C", "z"), (2, 1, "PATH", "/usr/bin  more"),
                   (3, 1, "Q", "quoted value")]


def test_unbound_variables(spark):
    instr = dk.instructions(files(spark, "Dockerfile", [
        "ENV P=a${P}\nRUN pip install x${P} $NOPE y$NOPE"]))
    x = dk.expand_variables(dk.run_commands(instr), dk.env_bindings(instr))
    got = sorted((r["variable"], r["n_words"], r["first_instr_no"]) for r in dk.unbound_variables(x).collect())
    assert got == [("NOPE", 2, 2), ("P", 1, 2)]


def req_mentions(spark, texts):
    return rq.requirement_mentions(files(spark, "Requirements", texts))


def test_requirement_lines(spark):
    rows = req_mentions(spark, ['Flask>=1.0  # web\nsix; python_version<"3"\na ~= 1.0',
                                "# note\n404: Not Found\n--index-url https://example.com",
                                "-e git+https://x.test/a.git#egg=a\n-e ./local\n--requirement b.txt\n-rc.txt\n"
                                "gitpython==1\nhttps://x.test/p.tar.gz\n./here"]).collect()
    got = sorted((r["url"][-18:-17], r["pos"], r["kind"], r["name"]) for r in rows)
    assert got == [("0", 1, "package", "Flask"), ("0", 2, "package", "six"), ("0", 3, "package", "a"),
                   ("2", 1, "vcs", "git+https://x.test/a.git#egg=a"), ("2", 2, "include", "b.txt"),
                   ("2", 3, "include", "c.txt"), ("2", 4, "package", "gitpython"),
                   ("2", 5, "vcs", "https://x.test/p.tar.gz")]


def test_include_resolution_with_cycle_and_missing(spark):
    rows = [(f"{BASE}/requirements.txt", "Requirements", "-r req/dev.txt\na\n-r missing.txt"),
            (f"{BASE}/req/dev.txt", "Requirements", "-rbase.txt\nb"),
            (f"{BASE}/req/base.txt", "Requirements", "-r dev.txt\nc")]
    current = spark.createDataFrame(rows, "url string, kind string, text string")
    m = rq.requirement_mentions(current)
    roots = current.filter(current.url == f"{BASE}/requirements.txt").select("url")
    reached = rq.reach(roots, rq.include_edges(m), current.select("url"))
    got = sorted((r["kind"], r["name"], r["from_url"][len(BASE):])
                 for r in rq.resolve_includes(reached, m).collect())
    assert got == [("package", "a", "/requirements.txt"), ("package", "b", "/req/dev.txt"),
                   ("package", "c", "/req/base.txt")]
    snap = spark.createDataFrame([(u, None) for u, _, _ in rows], "url string, error string")
    missing = rq.unresolved_includes(reached, rq.include_edges(m), snap).collect()
    assert [(r["target_url"][len(BASE):], r["reason"]) for r in missing] == [("/missing.txt", "not_fetched")]


def test_snapshot_latest_fetch_and_decoding(spark):
    t = dt.datetime
    rows = [
        (1, "u1", "r", "Dockerfile", 1, t(2026, 2, 1), 200, b"\xef\xbb\xbfRUN a\r\nRUN b"),
        (1, "u1", "r", "Dockerfile", 1, t(2026, 2, 1), 200, b"\xef\xbb\xbfRUN a\r\nRUN b"),
        (2, "u2", "r", "Requirements", 2, t(2026, 2, 1), 200, b"caf\xe9"),
        (3, "u3", "r", "Requirements", 3, t(2026, 2, 1), 404, b"404: Not Found"),
        (4, "u4", "r", "Requirements", None, t(2026, 2, 2), 200, None),
        (5, "u4", "r", "Requirements", None, t(2026, 2, 1), 200, b"late but older"),
        (6, "u5", "r", "Requirements", 6, t(2026, 2, 1), 200, b""),
        (8, "u6", "r", "Requirements", 6, t(2026, 2, 1), 200, b"tie b"),
        (7, "u6", "r", "Requirements", 6, t(2026, 2, 1), 200, b"tie a"),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, url string, repo string, kind string, dir_no long, "
                                     "fetched_at timestamp, status int, content binary")
    got = {r["url"]: (r["text"], r["error"], r["n_fetches"]) for r in mf.manifest_snapshot(df).collect()}
    assert got == {"u1": ("RUN a\nRUN b", None, 1), "u2": (None, "invalid_utf8", 1),
                   "u3": (None, "http_404", 1), "u4": (None, "no_content", 2), "u5": ("", None, 1),
                   "u6": ("tie b", None, 2)}


def test_catalog_urls(spark):
    rows = [(1, "Dockerfile", "o/r", "refs/heads/main", "  a/Dockerfile ", None),
            (2, "Dockerfile", "o/r", "main", "a/Dockerfile", None),
            (3, "Requirements", "o/r", None, "x.txt", None)]
    df = spark.createDataFrame(rows, "line_no long, kind string, repo string, ref string, path string, "
                                     "listed_at timestamp")
    got = sorted(tuple(r) for r in mf.manifest_catalog(df).collect())
    url = "https://raw.codehost.test/o/r/main/a/Dockerfile"
    assert got == [(1, "Dockerfile", url, url[:-11], "Dockerfile", 1),
                   (2, "Dockerfile", url, url[:-11], "Dockerfile", 1)]


def test_snapshot_queries_match_duckdb(spark, sf001, odd):
    from conftest import assert_same

    from pkgweave.plans import corpus_jobs as cj
    from pkgweave.plans import inference_jobs as ij

    for root in (sf001, odd):
        for fn, sql in [(cj.manifest_catalog, cj.MANIFEST_CATALOG_SQL),
                        (cj.manifest_snapshot, cj.MANIFEST_SNAPSHOT_SQL),
                        (cj.crawl_coverage, cj.CRAWL_COVERAGE_SQL),
                        (cj.duplicate_manifests, cj.DUPLICATE_MANIFESTS_SQL),
                        (ij.read_sources, ij.READ_SOURCES_SQL)]:
            assert_same(fn(spark, root), root, sql)
