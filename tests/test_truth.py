"""Truth reconciliation on small built exports with odd rows."""

from docsentinel.operators.truth import (attach_ground_truth, label_images, narrow_truth, unmatched_ids,
                                         wide_truth)

LABEL = "id string, isfraud string, fraudpattern string, birthday string, ethnicity string, class string, eye_color string"
META = "id string, birthday string, ethnicity string, class string, eye_color string, doc_type string"


def _exports(spark):
    # Made-up export rows: padded ids, an id in both exports, a null id, an odd flag.
    labels = spark.createDataFrame([
        ("a", "True", "face_morph", None, None, None, None),
        ("both", "False", "crop_and_replace", None, None, None, None),
        (None, "True", "text_overlay", None, None, None, None),
        (" c.jpg\t", "maybe", None, None, None, None, None),
        ("a", "True", "portrait_swap", None, None, None, None),
    ], LABEL)
    meta = spark.createDataFrame([("both", None, None, None, None, "passport"), ("g", None, None, None, None, "id_card"),
                                  (None, None, None, None, None, None)], META)
    return labels, meta


def test_narrow_and_wide_truth(spark):
    labels, meta = _exports(spark)
    narrow = sorted((tuple(r) for r in narrow_truth(labels, meta).collect()), key=str)
    assert narrow == sorted([("a", 1, "face_morph"), ("both", 0, "crop_and_replace"), (" c.jpg\t", None, None),
                             ("a", 1, "portrait_swap"), ("both", 0, None), ("g", 0, None)], key=str)
    wide = wide_truth(labels, meta)
    assert wide.count() == 8
    assert wide.columns[-1] == "doc_type"
    assert {r["isfraud"] for r in wide.where("id = 'both'").collect()} == {0, 1}


def test_label_images_fans_out_and_defaults(spark):
    labels, meta = _exports(spark)
    images = spark.createDataFrame([("a.png", "x"), ("both.jpg", "y"), ("none.png", "z"), (None, "w")],
                                   "name string, imageData string")
    out = label_images(images, narrow_truth(labels, meta))
    got = sorted((r["id"] or "", r["label"], r["fraudpattern"] or "") for r in out.collect())
    assert got == sorted([("a", 1, "face_morph"), ("a", 1, "portrait_swap"), ("both", 0, "crop_and_replace"),
                          ("both", 0, ""), ("none", 0, ""), ("", 0, "")])


def test_attach_and_unmatched_partition_the_features(spark):
    labels, meta = _exports(spark)
    feats = spark.createDataFrame([("a", [1.0]), (" both ", [2.0]), ("c", [3.0]), ("g", [4.0]), ("x", [5.0]),
                                   (None, [6.0]), ("a", [1.0])], "id string, features array<float>")
    attached = sorted((r["id"], r["isfraud"]) for r in attach_ground_truth(feats, labels, meta).collect())
    assert attached == [("a", 1), ("a", 1), ("both", 0), ("c", 1), ("g", 0)]
    missing = sorted(str(r["id"]) for r in unmatched_ids(feats, labels, meta).collect())
    assert missing == ["None", "x"]
