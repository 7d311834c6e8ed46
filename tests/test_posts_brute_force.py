"""The post jobs against a plain Python walk over each digest body.

The Python version splits the text with str.split and re, builds each post
string by concatenation and numbers the posts in reverse reading order; the
Spark jobs (the whole digest_to_posts chain and each of its steps) must give
the same rows for every digest of the small and the odd
tables (CRLF bodies, unknown titles, empty headings, long acts).
"""

import os
import re

import pandas as pd
import pytest

from actaflow.plans import posts as P

TITLE_TAGS = [("Destaques do DOU", "#Ato_Normativo"), ("cargos altos", "#Cargo_Alto"),
              ("Atos do presidente", "#Ato_Presidencial")]


def posts_of(body, day):
    body = re.sub(r"\n\n.*?$", "", body.replace("\r\n", "\n"))
    paragraphs = body.split("\n\n")
    title = paragraphs[0].strip()
    tag = next((t for phrase, t in TITLE_TAGS if phrase in title), None)
    extra = "#Extra" if "Extra" in title else ""
    out = []
    for topic in "\n\n".join(paragraphs[1:]).split("\n*"):
        pieces = topic.split("\n\n")
        p0 = pieces[0].strip()
        if p0.find("*", 1) == len(p0) - 1:
            topic_tag = "#" + pieces[0].replace("*", "").replace(".", "").replace(" ", "_")
            lines = pieces[1:]
        else:
            topic_tag, lines = "", pieces
        if lines and "Boletim Exemplo" in lines[-1]:
            lines = lines[:-1]
        for line in lines:
            if tag is None:
                out.append(None)
                continue
            text = (topic_tag + "  " + tag + ("  " + extra if extra else "") + "  #" + day + "\n" + line).strip()
            out.append(text)
    rows = []
    for seq, text in enumerate(reversed(out), start=1):
        if text is None:
            rows.append((seq, None, None, None, "unknown title"))
            continue
        wl = len(re.sub(r"http://\S+", "x" * 23, text)) - 1 + 2
        rows.append((seq, text, wl, wl <= 280, None if wl <= 280 else "too long"))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digest_to_posts_matches_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    want = {}
    for d in pd.read_parquet(os.path.join(root, "digests.parquet")).itertuples(index=False):
        day = pd.Timestamp(d.pub_date).strftime("%Y-%m-%d")
        for seq, text, wl, fits, error in posts_of(d.body, day):
            want[(int(d.digest_id), seq)] = (int(d.secao), None if seq == 1 else seq - 1, text, wl, fits, error)
    got = {}
    for r in P.digest_to_posts(spark, root).collect():
        got[(r.digest_id, r.seq)] = (r.secao, r.reply_to_seq, r.text, r.weighted_len, r.fits, r.error)
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (len(bad), bad[:1], [got[bad[0]], want[bad[0]]] if bad else None)


# --- each post query on its own, from the body as written ------------------------

def walk(body, day):
    """Headlines of one digest body as written (CR kept): a list of dicts
    with positions, heading, headline and the composed post text."""
    text = re.sub(r"\n\n.*?$", "", body)
    paragraphs = text.split("\n\n")
    title = body.split("\n\n")[0].strip()
    tag = next((t for phrase, t in TITLE_TAGS if phrase in title), None)
    extra = "#Extra" if "Extra" in title else ""
    rows = []
    for tpos, topic in enumerate("\n\n".join(paragraphs[1:]).split("\n*")):
        pieces = topic.split("\n\n")
        p0 = pieces[0].strip()
        heading, lines = (pieces[0], pieces[1:]) if p0.find("*", 1) == len(p0) - 1 else (None, pieces)
        if lines and "Boletim Exemplo" in lines[-1]:
            lines = lines[:-1]
        topic_tag = "" if heading is None else "#" + heading.replace("*", "").replace(".", "").replace(" ", "_")
        for hpos, line in enumerate(lines):
            post = None if tag is None else (
                topic_tag + "  " + tag + ("  " + extra if extra else "") + "  #" + day + "\n" + line).strip()
            rows.append(dict(topic_pos=tpos, headline_pos=hpos, heading=heading, headline=line, text=post))
    return dict(trailer_free=text, title=title, tag=tag, extra=extra,
                topics="\n\n".join(paragraphs[1:]).split("\n*"), rows=rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def walked(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    out = {}
    for d in pd.read_parquet(os.path.join(root, "digests.parquet")).itertuples(index=False):
        out[int(d.digest_id)] = (d, walk(d.body, pd.Timestamp(d.pub_date).strftime("%Y-%m-%d")))
    return root, out


def table(df, key, values):
    got = {}
    for r in df.collect():
        k = tuple(r[c] for c in key)
        assert k not in got, k
        got[k] = tuple(r[c] for c in values)
    return got


def same(got, want):
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (len(bad), bad[:1], [got[bad[0]], want[bad[0]]] if bad else None)


def test_trailer_titles_and_topics(spark, walked):
    root, digests = walked
    same(table(P.strip_trailer(spark, root), ["digest_id"], ["text"]),
         {(i,): (w["trailer_free"],) for i, (_, w) in digests.items()})
    same(table(P.tag_titles(spark, root), ["digest_id"], ["title", "title_tag", "extra_tag", "error"]),
         {(i,): (w["title"], w["tag"], w["extra"], None if w["tag"] else "unknown title")
          for i, (_, w) in digests.items()})
    same(table(P.split_topics(spark, root), ["digest_id", "topic_pos"], ["topic"]),
         {(i, p): (t,) for i, (_, w) in digests.items() for p, t in enumerate(w["topics"])})


def test_headlines_and_hashtags(spark, walked):
    root, digests = walked
    same(table(P.split_headlines(spark, root), ["digest_id", "topic_pos", "headline_pos"], ["heading", "headline"]),
         {(i, r["topic_pos"], r["headline_pos"]): (r["heading"], r["headline"])
          for i, (_, w) in digests.items() for r in w["rows"]})
    same(table(P.topic_hashtags(spark, root), ["digest_id", "topic_pos"], ["tag"]),
         {(i, r["topic_pos"]): ("#" + r["heading"].replace("*", "").replace(".", "").replace(" ", "_"),)
          for i, (_, w) in digests.items() for r in w["rows"] if r["heading"] is not None})


def test_posts_lengths_sections_and_sequence(spark, walked):
    root, digests = walked
    posts = {(i, r["topic_pos"], r["headline_pos"]): r["text"]
             for i, (_, w) in digests.items() if w["tag"] for r in w["rows"]}
    key = ["digest_id", "topic_pos", "headline_pos"]
    same(table(P.compose_posts(spark, root), key, ["text"]), {k: (t,) for k, t in posts.items()})

    def length(t):
        return len(re.sub(r"http://\S+", "x" * 23, t)) - 1 + 2
    same(table(P.check_post_length(spark, root), key, ["weighted_len", "fits"]),
         {k: (length(t), length(t) <= 280) for k, t in posts.items()})

    def section(t):
        return 1 if ("#Ato_Normativo" in t or "#Ato_Presidencial" in t) else (2 if "#Cargo_Alto" in t else None)
    same(table(P.infer_post_section(spark, root), key, ["secao", "extra"]),
         {k: (section(t), "#Extra" in t) for k, t in posts.items()})
    order = {}
    for k in sorted(posts, key=lambda k: (k[0], -k[1], -k[2])):
        order[k] = (sum(1 for o in order if o[0] == k[0]) + 1,)
    same(table(P.sequence_posts(spark, root), key, ["seq"]), order)


def test_thread_posts(spark, walked):
    root, digests = walked
    headers = table(P.thread_headers(spark, root), ["digest_id"], ["header"])
    want = {}
    for i, (_, w) in digests.items():
        if not w["tag"]:
            continue
        texts = [r["text"] for r in reversed(w["rows"])]
        seqs = list(range(1, len(texts) + 1))
        if len(texts) >= 2:
            texts, seqs = [headers[(i,)][0]] + texts, [0] + seqs
        for n, (seq, text) in enumerate(zip(seqs, texts)):
            want[(i, seq)] = (None if n == 0 else seqs[n - 1], text)
    same(table(P.thread_posts(spark, root), ["digest_id", "seq"], ["reply_to_seq", "text"]), want)
