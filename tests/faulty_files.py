"""Synthetic annotation files in every supported format. Many are deliberately malformed."""

import json

CLASS_FILE = 'Acme,0\r\n"Glo,bex", +7 \n\nAcme,3\nAlias,0\nbad,1.0\nbad,2\nlong,99999999999999999999\nx,1,2\n Acme,4\n'

CSV_FILES = {
    "data/train-b.csv": 'b.jpg,1,2,3,4,Acme\n"q ""x"", y.jpg",1,2,3,4,"Glo,bex",more\nb.jpg,1,2,3,4,Acme\n',
    "data/train-a.csv": "\n".join(
        [
            "img_file,x1,y1,x2,y2,class_name",
            "z.jpg,,,,,",
            "/abs/a.jpg,-5, 0,+10 ,0010,Alias",
            "b.jpg,5,6,7,9007199254740993,Acme,,",
            "",
            "d.jpg,,,,",
            '"e.jpg","","","","",""',
            "e.jpg,,,,, ",
            "e.jpg,1,2.5,3,4,Acme",
            "e.jpg,1,2,1e3,4,Acme",
            "e.jpg,1,2,3,٤,Acme",
            "f.jpg,10,10,10,5,Acme",
            "g.jpg,10,10,20,10,Acme",
            "h.jpg,1,2,3,4,acme",
            'i.jpg,1,2,3,4,"Acme',
        ]
    ),
    "data/-nameless.csv": "b.jpg,1,2,3,4,Acme",
    "data/val-a.csv": "b.jpg,1,2,3,4,bad\r\nb.jpg,,,,,\r\n",
}


def _make_object_xml(
    name: str = "cat",
    flags: str = "<truncated>0</truncated><difficult> 2 </difficult>",
    top: str = "2",
) -> str:
    bbox_xml = f"<xmin>1</xmin><ymin>{top}</ymin><xmax>30.5</xmax><ymax>4e1</ymax>"
    return f"<object><part><name>hand</name></part><name>{name}</name>{flags}<bndbox>{bbox_xml}</bndbox></object>"


def _make_voc_xml(*children: str) -> str:
    return f"<annotation>{''.join(children)}</annotation>"


VOC_DOCUMENTS = {
    "good": '<?xml version="1.0"?>\n<!-- note -->'
    + _make_voc_xml(
        _make_object_xml("c&#97;t"), _make_object_xml("dog</name><name>Nope")
    )
    + "\n",
    "marked": "﻿" + _make_voc_xml(_make_object_xml("<![CDATA[bus]]>")),
    "attributes": f'<!DOCTYPE note><note verified="yes" xmlns:x="urn:x"><x:by>me</x:by>{_make_object_xml()}</note>',
    "bare": "<annotation/>",
    "nested": _make_voc_xml(f"<group>{_make_object_xml('Nope')}</group>"),
    "empty": "",
    "cut": _make_voc_xml(_make_object_xml())[:-5],
    "doubled": _make_voc_xml() + _make_voc_xml(),
    "trailing": _make_voc_xml() + "text",
    "padded_name": _make_voc_xml(_make_object_xml(), _make_object_xml(" cat")),
    "no_flags": _make_voc_xml(_make_object_xml("Nope", flags="")),
    "wordy_flag": _make_voc_xml(
        _make_object_xml(flags="<truncated>1</truncated><difficult>yes</difficult>")
    ),
    "not_a_number": _make_voc_xml(_make_object_xml(top="NaN")),
    "blank_number": _make_voc_xml(_make_object_xml(top="")),
    "no_edges": _make_voc_xml(
        "<object><truncated>0</truncated><difficult>0</difficult><name>cat</name><bndbox/></object>"
    ),
}
VOC_FILES = {
    **{f"voc/Annotations/{key}.xml": content for key, content in VOC_DOCUMENTS.items()},
    "voc/Annotations/unlisted.xml": _make_voc_xml(_make_object_xml()),
    "voc/ImageSets/Main/007.txt": " good -1\r\n\ngood\t1\nabsent\n"
    + "\n".join(VOC_DOCUMENTS),
    "voc/ImageSets/Main/none.txt": "",
}

KITTI_FILES = {
    "kitti/train/labels/a b+%20.txt": "Car 0 0 0 1 2 3.5 4 0\r\n\nMisc 0 0 0 9 8 7 6\nMisc 0 0 0 9 8 7 6\n",
    "kitti/train/labels/empty.txt": "",
    "kitti/val/labels/bad.txt": (
        "car 0 0 0 1 2 3 4\nVan 0 0 0 1 2 3\nVan 0 0 0 1 2,5 3 4\nVan 0 0 0 1 2 inf 4\nVan 0 0 0 1 2 3 4f"
    ),
}

_COCO = {
    "images": [
        {"id": 1, "file_name": "old.jpg", "width": 1, "height": 1},
        {"id": 2, "file_name": "lone.jpg", "width": 30, "height": 20},
        {"id": 1, "file_name": "new.jpg", "width": 64, "height": 48},
    ],
    "categories": [
        {"id": 9, "name": "old"},
        {"id": 3, "name": "three"},
        {"id": 9, "name": "nine"},
    ],
    "annotations": [
        {
            "image_id": 1,
            "category_id": 9,
            "bbox": [1, 2, 3.5, 1],
            "segmentation": {"counts": "x"},
        },
        {
            "image_id": 1,
            "category_id": 9,
            "bbox": [1, 2, 3.5, 1],
            "segmentation": [[1, 2]],
            "iscrowd": False,
        },
        {
            "image_id": 1,
            "category_id": 3,
            "bbox": [0, 0, 9, 9],
            "iscrowd": 1,
            "area": 50,
        },
        {"image_id": 2, "category_id": 3, "bbox": [0, 0, 0.5, 9]},
        {"image_id": 5, "category_id": 3, "bbox": [0, 0, 9, 9]},
        {"image_id": 1, "category_id": 4, "bbox": [0, 0, 9, 9]},
        *(
            {"bbox": invalid_bbox, "image_id": 1, "category_id": 3}
            for invalid_bbox in ([0, 9, 9], [0, "1", 9, 9], [0, None, 9, 9], None)
        ),
    ],
}
COCO_FILES = {
    "coco/annotations/instances_2017.json": json.dumps(_COCO),
    "coco/annotations/instances_bare.json": json.dumps({"images": _COCO["images"][:1]}),
    "coco/annotations/instances_cut.json": json.dumps(_COCO)[:-20],
    "coco/annotations/instances_trailing.json": json.dumps(_COCO) + "}",
    "coco/annotations/instances_empty.json": "",
}


def _make_node(code: str, *children: dict) -> dict:
    return {
        "LabelName": code,
        "Subcategory": list(children),
        "Part": [{"LabelName": "/part"}],
    }


def _make_node_chain(depth: int) -> dict:
    return (
        _make_node(f"/link{depth}", _make_node_chain(depth - 1))
        if depth
        else {"LabelName": "/d"}
    )


_HIERARCHY = _make_node(
    "/root",
    _make_node(
        "/v",
        _make_node("/unlisted", _make_node("/c"), _make_node("/b")),
        _make_node("/c"),
    ),
    _make_node("/v", _make_node_chain(19)),
)
_DESCRIPTIONS = (
    '/a,Tarnwix\n\n/b,"Olbreth\'s `cap"""\r\n/c,Tarnwix\n/v,Vessomark\n/d,Quenlo\n'
)
_BOXES = "\n".join(
    [
        "one,x,/a,1,0.1,0.9,0.1,0.9",
        *(
            f"{key},x,{code},1,0.25,7.5e-1,0,1.5,0,0"
            for key in ("one", "two")
            for code in ("/a", "/b", "/c", "/c", "/z")
        ),
        "",
        "one,x,/a,1,0.1,0.9,0.1",
        "one,x,/a,1,0.1,NaN,0.1,0.9",
        "one,x,/a,1,0.9,0.1,0.1,0.9",
        "narrow,x,/a,1,0.375,0.625,0.1,0.9",
        "sizeless,x,/a,1,0.1,0.9,0.1,0.9",
        "unknown,x,/a,1,0.1,0.9,0.1,0.9",
    ]
)
EDITIONS = ("v3", "v4", "challenge2018")
OPEN_IMAGES_DOCUMENTS = {
    **{f"oid/{edition}/classes.csv": _DESCRIPTIONS for edition in EDITIONS},
    **{f"oid/{edition}/hierarchy.json": json.dumps(_HIERARCHY) for edition in EDITIONS},
    "oid/v3/classes.csv": _DESCRIPTIONS + "/a,Renamed",
    "oid/v3/trainable.txt": "/a\n/undescribed\n\n/c\n/a\n",
}
OPEN_IMAGES_FILES = {
    **{f"oid/{edition}/train-0.csv": _BOXES for edition in EDITIONS},
    "oid/v4/validation-0.csv": _BOXES,
    "oid/challenge2018/val_ids-0.csv": "one\ntwo\ntwo\nnobody\n",
}
OPEN_IMAGES_SIZES = {
    "one": (100, 50),
    "two": (8, 8),
    "narrow": (4, 100),
    "sizeless": (None, 10),
}
