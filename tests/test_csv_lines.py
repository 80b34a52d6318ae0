"""Binding landed CSV lines by header, on small made-up files with odd lines."""

from meteostar.sources.csv_lines import bind_by_header, layout_profile, salvaged

HEADER = "execution_id,location_name,temp_c,condition_text"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, text string")


def test_fields_bind_by_header_name(spark):
    # Made-up landed lines for the test: station names and values are invented.
    rows = [
        ("f/weatherapi_20251101.csv", 1, "﻿" + HEADER),
        ("f/weatherapi_20251101.csv", 2, 'E1,"Hà, Nội",21.5,"Trời ""oi"" bức"'),
        ("f/weatherapi_20251101.csv", 3, "E1,Huế"),
        ("f/weatherapi_20251101.csv", 4, "E1,Vinh,20,Mưa,extra"),
        ("f/weatherapi_20251101.csv", 5, ""),
        ("f/weatherapi_20251101.csv", 6, 'E1,"open quote,20,x'),
        ("f/weatherapi_20251101.csv", 7, 'E1,"closed"after,20,x'),
        ("g/weatherapi_20251102.csv", 1, "location_name,execution_id"),
        ("g/weatherapi_20251102.csv", 2, ",E2"),
    ]
    bound, rejects = bind_by_header(lines(spark, rows))
    got = {(r.file_name, r.line_no): r for r in bound.collect()}
    a = got[("f/weatherapi_20251101.csv", 2)]
    assert (a.execution_id, a.location_name, a.temp_c, a.condition_text) == ("E1", "Hà, Nội", "21.5", 'Trời "oi" bức')
    short = got[("f/weatherapi_20251101.csv", 3)]
    assert short.location_name == "Huế" and short.temp_c is None and short.country is None
    assert got[("f/weatherapi_20251101.csv", 4)].condition_text == "Mưa"
    other = got[("g/weatherapi_20251102.csv", 2)]
    assert other.execution_id == "E2" and other.location_name == ""
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(6, "open_quote"), (7, "text_after_quote")]
    assert len(got) == 4


def test_layout_profile_counts_lines(spark):
    rows = [("f", 1, "﻿" + HEADER), ("f", 2, "a,b"), ("f", 3, "a,b,c,d,e"), ("f", 4, 'a,"b'), ("f", 5, "")]
    p = layout_profile(lines(spark, rows)).first()
    assert (p.header_columns, p.layout, p.has_bom) == (4, "other", True)
    assert (p.data_lines, p.short_lines, p.long_lines, p.bad_lines) == (3, 1, 1, 1)


def test_long_fields_and_first_faults(spark):
    # Made-up lines: a quoted note of 100,000 characters, and the faults a careless writer makes.
    note = 'a,""b"" ' * 12_500
    rows = [("f", 1, "note,temp_c"), ("f", 2, f'"{note}",1'), ("f", 3, f'"{note}'), ("f", 4, 'x,"a"b"'), ("f", 5, '"a","b" ,c'), ("f", 6, 'a"b,c')]
    bound, rejects = bind_by_header(lines(spark, rows))
    assert [r.temp_c for r in bound.collect()] == ["1"]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [
        (3, "open_quote"), (4, "text_after_quote"), (5, "text_after_quote"), (6, "open_quote")]


def test_quotes_may_begin_inside_a_field(spark):
    # Made-up lines with quotes inside, around and next to their fields.
    rows = [("f", 1, "execution_id,location_name,temp_c"), ("f", 2, 'a,b"c",e'), ("f", 3, 'a,b"c,d""x"'), ("f", 4, '"",x"",""""'),
            ("f", 5, 'a,b"c"d,e'), ("f", 6, 'a,b"c,e'), ("g", 2, "without,its,header")]
    bound, rejects = bind_by_header(lines(spark, rows))
    assert {r.line_no: (r.execution_id, r.location_name, r.temp_c) for r in bound.collect()} == {
        2: ("a", 'b"c"', "e"), 3: ("a", 'b"c,d"x"', None), 4: ("", 'x""', '"')}
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(2, "no_header"), (5, "text_after_quote"), (6, "open_quote")]


def test_salvaged_lines_keep_what_the_quotes_have_not_touched(spark):
    # Made-up lines with careless quotes around the condition text, in two layouts.
    tail = "1003,2025-11-25 10:00,2025-11-25 10:00:05"
    rows = [("f", 1, "execution_id,temp_c,condition_text,condition_icon,condition_code,last_updated,extract_time"),
            ("f", 2, f'E1,20.5,"Rain, "heavy", now","//i.png",{tail}'), ("f", 3, f'E1, 21,"Sunny,//i.png,{tail}'),
            ("f", 4, f'E1,"20,"x"y,//i.png,{tail}'), ("f", 5, 'E1,20,"x"y,//i.png,code,2025-11-25 10:00,2025-11-25 10:00:05'),
            ("f", 6, 'E1,20,"x"y,//i.png,1003,2025-02-30 10:00,2025-11-25 10:00:05'), ("f", 7, f'E1,"{tail}'), ("f", 8, f"E1,20,Sunny,//i.png,{tail}"),
            ("g", 1, "temp_c,condition_text,condition_code,last_updated,extract_time"), ("g", 2, f'7,"a"b,{tail}')]
    table = lines(spark, rows)
    _, broken = bind_by_header(table)
    found = salvaged(broken, table).collect()
    assert {(r.file_name, r.line_no) for r in found} == {("f", n) for n in range(2, 8)} | {("g", 2)}
    assert {(r.file_name, r.line_no, r.execution_id, r.temp_c, r.condition_code, r.extract_time) for r in found if r.saved} == {
        ("f", 2, "E1", "20.5", "1003", "2025-11-25 10:00:05"), ("f", 3, "E1", " 21", "1003", "2025-11-25 10:00:05"),
        ("g", 2, None, "7", "1003", "2025-11-25 10:00:05")}
