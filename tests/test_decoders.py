"""Message and workbook decoders on small files the tests write themselves."""

import io
import zipfile

from statcube.sources import workbook_files

# A made-up generic-data message: two observations, one without a value, and
# an error page stored where a message was expected.
MESSAGE = """<message:GenericData xmlns:message="urn:m" xmlns:generic="urn:g">
<message:Header><message:ID>7</message:ID><message:Prepared>2024-03-01T01:30:00Z</message:Prepared></message:Header>
<message:DataSet>
<generic:Obs><generic:ObsKey><generic:Value id="MEASURE" value="1"/><generic:Value id="REGION" value="AUS"/>
<generic:Value id="TIME_PERIOD" value="2024-01"/></generic:ObsKey><generic:ObsValue value="12.5"/>
<generic:Attributes><generic:Value id="OBS_STATUS" value="p"/></generic:Attributes></generic:Obs>
<generic:Obs><generic:ObsKey><generic:Value id="MEASURE" value="2"/><generic:Value id="REGION" value="1"/>
<generic:Value id="TIME_PERIOD" value="2024-02"/></generic:ObsKey></generic:Obs>
</message:DataSet></message:GenericData>"""
ERROR_PAGE = "<html><body>Gateway timeout</body></html>"


def _xlsx() -> bytes:
    # A made-up two-sheet workbook: shared, inline and numeric cells, an empty one.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                           f'<sheet name="Index" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Data1" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            '</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>Notes</t></si><si><r><t>Houses ;</t></r>'
                                f'<r><t> Victoria ;</t></r></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1">'
                                    f'<c r="A1" t="s"><v>0</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main}"><sheetData>'
                                    f'<row r="1"><c r="B1" t="s"><v>1</v></c></row>'
                                    f'<row r="11"><c r="A11"><v>45000</v></c><c r="B11"/>'
                                    f'<c r="AA11" t="inlineStr"><is><t>np</t></is></c></row>'
                                    f'</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_workbook_cells_decode_every_cell_kind():
    cells = sorted(workbook_files.workbook_cells(_xlsx()))
    assert cells == [("Data1", 1, 2, "Houses ; Victoria ;"), ("Data1", 11, 1, "45000"),
                     ("Data1", 11, 27, "np"), ("Index", 1, 1, "Notes")]


def test_read_workbooks_distributes_files(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"book{i}.xlsx").write_bytes(_xlsx())
    df = workbook_files.read_workbooks(spark, str(tmp_path))
    assert df.count() == 12 and df.select("path").distinct().count() == 3
