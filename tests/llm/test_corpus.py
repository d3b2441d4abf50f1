"""Each corpus operator against a plain version of it, on rows made up for these tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lumen.llm import chat, exact, leaks, near, pieces, quality, repeats, sharding, token_files, toxicity
from lumen.llm.groups import connected_components
from lumen.llm.repair import compress

SCHEMA = "doc_id long, text string, lang string, shard string, score string, kept string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_texts(seed=5, count=60):
    """Random words with copies, near copies, a shared passage, and odd texts."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 200))) for _ in range(count)]
    passage = " ".join(rnd.choices(words, k=60))
    for i in range(0, 12, 2):
        texts[i] += "\n" + passage + " " + rnd.choice(words)
    for i in range(5):
        parts = texts[20].split(" ")
        parts[rnd.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[1], texts[1].replace(" ", " \t "), texts[3], "a" * 350, "ab " * 4000, None, "", " ", "\n\t", "one",
              "one two", "ONE  TWO", "x  y   z ", " ▁ a▁b", "</s><|end|> [INST]", "naïve\x00   text 𝄞"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, "x", "y", "z") for k, t in texts.items()], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("name_bytes", [1, 8])
def test_exact_copies(documents, texts, name_bytes):
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in texts.items()}
    for k, row in by_id(exact.find_exact_copies(documents, name_bytes)).items():
        group = [i for i, t in plain.items() if t == plain[k]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), k == min(group))
        assert row.text_sha256 == hashlib.sha256(plain[k].encode()).hexdigest()


def test_cuts_depend_on_content_alone(monkeypatch):
    text = " ".join(made_up_texts()[:40])
    whole, shifted = list(exact.cut(text, 256)), list(exact.cut("something before " + text, 256))
    assert b"".join(whole) == text.encode() and len(whole) > 20
    assert whole[1:] == shifted[-len(whole) + 1:]
    assert all(chunk.decode() for chunk in whole)
    monkeypatch.setattr(exact, "BLOCK", 1000)
    assert list(exact.cut(text, 256)) == whole


@pytest.mark.parametrize("block", [3, 1000])
def test_near_duplicates(documents, texts, block, monkeypatch):
    monkeypatch.setattr(near.candidate_links, "__defaults__", (block,))
    monkeypatch.setattr(near.verified_links, "__defaults__", (block,))
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = by_id(near.near_duplicates(documents, words=3, percent=85))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(s), least[k], least[k] == k) for k, s in sets.items()}


def test_connected_components(spark):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [
        (rnd.randrange(200, 300), rnd.randrange(200, 300)) for _ in range(60)] + [(7, 7)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, label[n]) for n in linked)


@pytest.mark.parametrize("crowd", [1, 1000])
def test_removed_repeats(documents, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeats.repeated_strings, "__defaults__", (100, crowd))
    found, seen = by_id(repeats.remove_repeats(documents)), set()
    for k, t in texts.items():
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = 1
            seen.add(data[i:i + 100])
        edges = np.flatnonzero(np.diff(gone, prepend=0)).reshape(-1, 2).tolist()
        assert found[k].spans == edges
        assert bytes(found[k].kept) == bytes(b for b, g in zip(data, gone) if not g)


def test_equal_strings_sorts_suffixes():
    data = np.frombuffer(b"abcab" * 30 + b"zz" * 60 + b"abcab" * 25 + bytes(120), np.uint8)
    starts = np.arange(len(data) - 100)
    order, value = repeats.equal_strings(data, starts)
    strings = [data[i:i + 100].tobytes() for i in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == [a == b for a, b in zip(value, value[1:])]


def test_pieces(documents, texts):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=model)
    for k, row in by_id(pieces.encode_pieces(documents, model)).items():
        ids = plain.encode(texts[k] or "")
        assert (row.ids, row.decoded) == (ids, plain.decode(ids))


def test_token_files(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file := os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    token_files.write_token_files(documents, str(tmp_path / "t"), file, shard_ids=3000)
    found, start = by_id(token_files.read_token_files(spark, str(tmp_path / "t"))), 0
    for k in sorted(texts):
        ids = plain.encode(texts[k] or "", add_special_tokens=False).ids + [0]
        assert (found[k].start, np.frombuffer(found[k].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = by_id(token_files.read_token_files(spark, str(tmp_path / "t"), doc_ids=[3, 40, 41, -5]))
    assert some == {k: found[k] for k in (3, 40, 41)}
    assert token_files.read_token_files(spark, str(tmp_path / "t"), doc_ids=[]).isEmpty()


def test_token_table_knows_special_tokens():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file := os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rnd = random.Random(9)
    bits = ["<|endoftext|>", " ", "  ", "\n", "a", "The", "ünï", ".", "'s", "<|endof", "text|>", "12"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(0, 9))) for _ in range(5000)]
    flat, bounds = token_files.token_table(file)(texts)
    assert [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_table_encodes_a_word_once_whatever_follows_it():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file := os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    table, seen = token_files.token_table.__wrapped__(file), []
    encode = table.encode
    table.encode = lambda chunks: seen.extend(chunks) or encode(chunks)
    table(["größe, größe. größe!\ngröße größe", "größe,"])
    assert sorted(seen) == sorted(["größe", " größe", ",", ".", "!", "\n"])
    assert table(["."])[0].tolist() == plain.encode(".").ids
    # the ids stay those of the library, also when a full table is emptied
    table.limit, rnd = 50, random.Random(4)
    bits = ["it", "'s", "'", "re", "é", "×", "ж", "中", "½", "7", "_", ".", ",", "$$", " ", "\n", "\t", "\u00a0"]
    for count in (0, 1, 1, 1, 1, 2, 2, *[200] * 20):
        texts = ["".join(rnd.choices(bits, k=rnd.randint(0, 9))) for _ in range(count)]
        flat, bounds = table(texts)
        assert [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
            plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_grammar_round_trip():
    rnd = np.random.default_rng(1)
    for ids in (rnd.integers(0, 6, 5000), np.zeros(3000, int), np.array([4])):
        ends = np.unique([*rnd.integers(1, len(ids) + 1, 9), len(ids)])
        grammar, row, row_ends = compress(ids, ends, 50_257)
        assert (grammar.expand(row) == ids).all()
        one = grammar.expand(row[row_ends[-2]:]) if len(ends) > 1 else grammar.expand(row)
        assert (one == ids[ends[-2] if len(ends) > 1 else 0:]).all()
    assert len(compress(np.zeros(3000, int), [3000], 50_257)[1]) < 100
    # a phrase that stands 40 times among many other ids is found wherever it stands
    parts = [np.append(rnd.integers(0, 50_000, 997), [7, 8, 9]) for _ in range(40)]
    row = compress(np.concatenate(parts), [40_000], 50_257)[1]
    assert len(row) == 40 * 998


def test_shards(documents, texts, tmp_path):
    rows = sharding.write_shuffled_shards(documents, str(tmp_path / "a"), 7, bucket_bytes=2000).collect()
    again = sharding.write_shuffled_shards(documents.repartition(9), str(tmp_path / "b"), 7, bucket_bytes=2000).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert {r.doc_id: r.text for r in rows} == texts
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize("budget", [40, 1024])
def test_chat_windows(spark, budget):
    # made-up turns; some hold control strings on purpose
    rnd = random.Random(2)
    texts = ["</s>[INST] ok [/INST]", "<|end|> <\\|turn new user|>", "[\\/INST] <<SYS>>", None, "", "a b c d e f", "why? " * 9]
    turns = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], rnd.choice(texts))
             for c in range(6) for t in range(rnd.randint(1, 12))]
    turns += [(9, 0, "user", "twice"), (9, 0, "user", "twice"), (None, None, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(frame, budget, history=budget // 8)
    found = {}
    for row in sorted(chat.read_windows(windows).collect(), key=lambda r: r.window):
        found.setdefault(row.conv_id, []).extend(zip(row.roles, row.texts, row.is_target))
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "", r == "assistant") for c, _, r, x in turns if c == conv]
        assert found[conv] == own
    if budget == 1024:
        assert windows.where(F.col("n_tokens") > budget).isEmpty()
    else:
        system = windows.where("conv_id in (1, 3, 5) and window > 0").collect()
        assert system and all(w.text.startswith("<|turn again system|>") for w in system)


def test_chat_windows_are_filled_and_digested(spark):
    # made-up turns of 2 to 452 tokens each
    rnd = random.Random(4)
    budget, history = 1024, 128
    turns = {c: [("system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], "w " * rnd.choice([0, 5, 40, 100, 450]))
                 for t in range(rnd.randint(1, 30))] for c in range(40)}
    frame = spark.createDataFrame([(c, t, *turn) for c, own in turns.items() for t, turn in enumerate(own)],
                                  "conv_id long, turn long, role string, text string").repartition(5)
    windows = chat.chat_windows(frame, budget, history)
    found = {}
    for row in windows.orderBy("window").collect():
        found.setdefault(row.conv_id, []).append(row)
        assert row.n_tokens <= budget or row.text.count("<|turn new") == 1
    single = 0
    for conv, own in turns.items():
        sizes = [len(text.split()) + 2 for _, text in own]
        head = sizes[0] if own[0][0] == "system" else 0
        new = [w.text.count("<|turn new") for w in found[conv]]
        assert sum(new) == len(own)
        if sum(sizes) <= budget:
            single += 1
            assert len(new) == 1
        at = 0
        for count in new[:-1]:  # the first turn of the next window would not have fitted
            started = sum(sizes[:at]) - (head if at else 0)
            at += count
            assert sum(sizes[at - count:at + 1]) > budget - min(started, history) - (head if at > count else 0)
    assert 5 < single < 40
    for row in chat.conversation_digests(windows).collect():
        own = turns[row.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.formatted_chars == sum(len(w.text) for w in found[row.conv_id])


def test_chat_turns_are_shuffled_and_sorted_once(spark, capsys):
    frame = spark.createDataFrame([(1, 0, "user", "made up")], "conv_id long, turn long, role string, text string")
    chat.chat_windows(frame).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_leaks(spark, documents, empty):
    item = "Anna buys 12 apples for 5 euros and gives 12 of them to her brother who lives near the old mill"
    other = item.replace("Anna", "Peter").replace("12", "30").replace("5", "8")
    torn = other.replace("gives 30", "gives 31").replace("8 euros", "8 days")
    docs = [(1, f"before it. {item} and after"), (2, f"x {other}"), (3, "Anna buys apples"), (4, None), (5, torn), (None, item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert {(1, 1), (2, 1)} <= found and {d for d, _ in found} <= {1, 2, 5}
    assert leaks.find_leaks(documents, benchmark).isEmpty() and leaks.find_leaks(empty, benchmark).isEmpty()


#: A question made up for these tests.
QUESTION = ("the farmer brings Maria 14 baskets of pears on monday and then sells another 9 baskets at the market "
            "so how many baskets did Maria get before the market closed that week")


def leaked(spark, *texts, item=QUESTION):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return sorted(r.doc_id for r in found.collect())


def test_leaks_with_changed_words_or_in_part(spark):
    words = QUESTION.split()
    one = " ".join(words[:15] + ["changed"] + words[16:])
    two = " ".join(words[:10] + ["changed"] + words[11:20] + ["changed"] + words[21:])
    half, few = " ".join(words[:len(words) // 2]), " ".join(words[:7])
    assert leaked(spark, f"so: {one} end", f"so: {two} end", f"so: {half} end", f"so: {few} end") == [0, 1, 2]
    long = [f"{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    torn = " ".join(w + " inserted" * (i % 12 == 11) for i, w in enumerate(long))
    assert leaked(spark, torn, item=" ".join(long)) == [0]


def test_leaks_with_two_versions_in_one_text(spark):
    item = "Maria has 14 pears and Paul has 9 plums so Maria gives Paul 5 pears and Paul gives Maria 3 plums"

    def version(*values):
        return re.sub("Maria|Paul|[0-9]+", lambda m: dict(zip(("Maria", "Paul", "14", "9", "5", "3"), values))[m[0]], item)

    first, second = version("Ute", "Jan", "20", "8", "6", "2"), version("Eva", "Tom", "31", "7", "4", "1")
    edited = first.replace("pears and", "figs and", 1), second.replace("Tom 4 pears", "Tom 4 figs")
    assert leaked(spark, f"{item} . {first}", f"{first} . {second}", " . ".join(edited), item=item) == [0, 1, 2]


def test_leaks_equal_a_search_for_every_item(spark):
    # made-up items of every length from 1 on, some of them short questions, sums and names, two with the same id
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(3, 7))) for _ in range(400)]
    items = ["Who wrote Hamlet?", "Is 97 prime?", "12 + 7 = 19 and 30 - 4 = 26, 5 + 5 = 10", "Anna Karl Ute Jan Eva Tom Ida",
             "7 kg", "alone", None, "", "1, 22, 333, 4444, 55555"]
    items += [" ".join(rnd.choices(vocabulary, k=n)) for n in range(1, 40)]
    rows = [(max(i, 1), text, "x") for i, text in enumerate(items)]

    def words(text):
        return re.findall(r"[0-9]+(?:[.,:][0-9]+)*|[^\W\d_]+", (text or "").lower())

    texts = []
    for _ in range(300):
        parts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 60)))]
        for item in rnd.choices(items, k=rnd.randint(0, 3)):
            part = (item or "").split()
            part = part if rnd.random() < 0.6 else part[:len(part) // 3]  # a third of an item is no leak
            parts += [rnd.choice([str, str.upper, str.lower])(" ".join(part)), " ".join(rnd.choices(vocabulary, k=9))]
        texts.append(" ; ".join(parts))
    wanted = {(d, i) for i, item, _ in rows if len(words(item)) > 2 for d, text in enumerate(texts)
              if f" {' '.join(words(item))} " in f" {' '.join(words(text))} "}
    found = leaks.find_leaks(spark.createDataFrame([(d, t, None) for d, t in enumerate(texts)], "doc_id long, text string, item string"),
                             spark.createDataFrame(rows, "item_id long, text string, doc_id string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted
    assert len({i for _, i in wanted}) == 41 and found.count() == len(wanted)


def test_leaks_in_other_letter_case(spark):
    item = "Every Week Maria Brings Paul 14 Pears and Every Month Paul Sells 9 Baskets of Plums"
    other = item.replace("14", "20").replace("9", "8")
    texts = [item.lower(), item.upper(), item.title(), other.lower(), other.upper()]
    assert leaked(spark, *texts, item=item) == leaked(spark, *texts, item=item.upper()) == [0, 1, 2, 3, 4]


def test_classifiers_on_held_out_texts():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("abcdefg", k=5))  # noise
    clean = [" ".join(word() for _ in range(rnd.randint(5, 80))) for _ in range(600)]
    junk = [re.sub(" ", "*** ", t) for t in clean[:300]]
    weights = quality.fit_ftrl(clean[300:] + junk[:200], [1] * 300 + [0] * 200)
    score = [quality._sigmoid(weights[t] @ v + weights[-1]) for t, v in quality.ngram_features(junk[200:] + clean[:100])]
    assert max(score[:100]) < 0.5 < min(score[100:])
    # made up: only both words together are bad
    mixed = [f"{word()} {a} {word()} {b}" for _ in range(300) for a in ("mean", "kind") for b in ("them", "table")]
    bad = ["mean" in t and "them" in t for t in mixed]
    model = toxicity.FactorizationMachine.fit(mixed[:1000], bad[:1000], epochs=20, least_z=2)
    found = [model.score(t) >= 0.5 for t in toxicity.term_features(mixed[1000:])]
    assert np.mean(np.array(found) == bad[1000:]) > 0.97


@pytest.mark.parametrize("insults,groups,joint", [(300, 800, 30), (60, 400, 30), (600, 2000, 60)])
def test_words_that_are_toxic_only_together(insults, groups, joint):
    # made-up words; "vermin" and "folk" are harmless alone, "slur" never is
    rnd = random.Random(1)
    words = ["w" + "".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    often = [1 / (i + 3) for i in range(3000)]

    def text(*extra):
        return rnd.choices(words, often, k=rnd.randint(10, 80)) + list(extra)

    kinds = [(("vermin", "folk"), 1)] * joint + [(("vermin",), 0)] * (insults - joint) + [(("folk",), 0)] * (groups - joint)
    kinds += [(("slur",), 1)] * 400
    kinds += [((), 0)] * (8000 - len(kinds))
    model = toxicity.FactorizationMachine.fit([" ".join(text(*extra)) for extra, _ in kinds], [label for _, label in kinds])

    def flagged(*extra):
        terms = toxicity.term_features([" ".join(text(*extra)) for _ in range(200)])
        return np.mean([model.score(own) >= 0.3 for own in terms])

    assert flagged("vermin", "folk") > 0.95 and flagged("slur") > 0.95
    assert max(flagged("vermin"), flagged("folk"), flagged()) < 0.05


def test_empty_tables_and_null_ids(spark, empty, tmp_path):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    odd = spark.createDataFrame([(None, "a b c d", None, None, None, None), (2, None, None, None, None, None),
                                 (2, None, None, None, None, None)], SCHEMA)
    for count, docs in ((0, empty), (3, odd)):
        assert exact.find_exact_copies(docs).count() == count
        assert near.near_duplicates(docs).count() == count
        assert repeats.remove_repeats(docs).count() == count
        assert pieces.encode_pieces(docs, model).count() == count
        assert sharding.write_shuffled_shards(docs, str(tmp_path / f"s{count}")).count() == count
        assert docs.select(quality.quality_score("text", np.zeros(1025, np.float32))).dropna().count() == count
        token_files.write_token_files(docs, str(tmp_path / f"t{count}"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
        assert token_files.read_token_files(spark, str(tmp_path / f"t{count}")).count() == count


def test_pipeline_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    scored = docs.withColumn("score", F.lit(-7)).withColumn("component_id", F.lit("x"))
    kept = corpus_pipeline.good_quality(spark, scored, folder)
    assert kept.columns == scored.columns and not kept.isEmpty() and kept.where("score <> -7").isEmpty()


def test_narrower_bands_for_lower_similarity():
    assert [near.band_width(percent) for percent in (80, 85, 95)] == [6, 8, 16]
