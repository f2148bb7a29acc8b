import json

from vidtally.plans.reports import display_labels
from vidtally.sources.watchlist import read_watchlist_json
from vidtally.plans.ingest import watchlist_entries, channel_id_batches


def test_watchlist_file_to_batches(spark, tmp_path):
    # Made-up labels and ids for the test, with padding, a shared id and emoji.
    data = {" Canal Uno ": "UC" + "a" * 22 + " ", "Canal uno alt": "UC" + "a" * 22, "📺 Dos": "UC" + "b" * 22}
    data.update({f"c{i:03d}": f"UC{i:022d}" for i in range(60)})
    path = tmp_path / "watch.json"
    path.write_text(json.dumps(data, ensure_ascii=False), encoding="utf-8")
    wl = read_watchlist_json(spark, str(path))
    assert wl.count() == len(data)
    entries = {r.channel_id: r.labels for r in watchlist_entries(wl).collect()}
    assert entries["UC" + "a" * 22] == sorted([" Canal Uno ", "Canal uno alt"])
    batches = sorted(channel_id_batches(wl).collect())
    assert [b.n_ids for b in batches] == [50, 12]
    assert sum(len(b.ids.split(",")) for b in batches) == 62
    assert all(" " not in b.ids for b in batches)


def test_display_labels(spark):
    df = spark.createDataFrame([("x", 1, 2)], "ChannelName string, views long, other long")
    assert display_labels(df).columns == ["📺", "👀", "other"]


def _tiny_xlsx(path):
    """A hand-made workbook for the test: shared and inline strings, a date, an empty cell, escapes."""
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="B4" s="1"><v>45658</v></c>'
             '<c r="C4" t="inlineStr"><is><t xml:space="preserve"> a&#13;\nb_x0001_ </t></is></c></row>'
             '<row r="7"><c r="A7" t="inlineStr"><is><t>v2</t></is></c><c r="C7"><v>12</v></c></row>'
             '</sheetData></worksheet>')
    shared = (f'<sst xmlns="{main}"><si><t>video_id</t></si><si><t>CreatedOn</t></si><si><t>title</t></si>'
              '<si><r><t>v</t></r><r><t>1</t></r></si></sst>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="other" sheetId="1" r:id="rId1"/>'
                                      '<sheet name="videos" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)
