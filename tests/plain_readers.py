"""Pure-Python reference parsers for the annotation formats, used to verify the Spark loaders."""

import csv
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.etree import ElementTree
from boxwright.sources.voc import VOC_LABELS
from tests.support import box

NULL_BOX = box(None, None, None, None)


def split_lines(content: str) -> list[str]:
    return re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", content)) if content else []


def fields_of(line: str) -> list[str]:
    return next(csv.reader([line]))


def whole_number(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def finite_number(text: str) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_class_lines(content: str) -> list[dict]:
    rows, labels = [], {}
    for line_no, fields in enumerate(map(fields_of, split_lines(content)), 1):
        row = {"line_no": line_no, "class_name": None, "label": None}
        if len(fields) != 2:
            rows.append({**row, "status": "field_count"})
        elif whole_number(fields[1]) is None:
            rows.append({**row, "status": "malformed_id"})
        elif fields[0] in labels:
            rows.append({**row, "status": "duplicate_name"})
        else:
            labels[fields[0]] = int(fields[1])
            rows.append(
                {
                    **row,
                    "status": "ok",
                    "class_name": fields[0],
                    "label": int(fields[1]),
                }
            )
    names = {label: name for name, label in labels.items()}
    return [{**row, "label_name": names.get(row["label"])} for row in rows]


def _get_csv_reject_reason(fields: list[str], labels: dict) -> str | None:
    if len(fields) < 6:
        return "too_few_fields"
    if fields[1:6] == [""] * 5:
        return None
    bbox = box(*map(whole_number, fields[1:5]))
    errors = [f"malformed_{coord}" for coord, value in bbox.items() if value is None]
    errors = errors or [
        f"{axis}_order" for axis in "xy" if bbox[f"{axis}2"] <= bbox[f"{axis}1"]
    ]
    return errors[0] if errors else None if fields[5] in labels else "unknown_class"


def parse_csv_dataset(
    lines: list[dict], classes_csv: str
) -> tuple[list[dict], list[dict]]:
    """Parse CSV annotation lines and return the accepted and rejected rows."""
    labels = {
        row["class_name"]: row["label"]
        for row in parse_class_lines(classes_csv)
        if row["status"] == "ok"
    }
    accepted = []
    rejected = []
    images_by_split = defaultdict(dict)
    n_boxes = Counter()
    for line in sorted(lines, key=lambda line: (line["file"], line["line_no"])):
        fields = fields_of(line["line"])
        if reason := _get_csv_reject_reason(fields, labels):
            rejected.append({**line, "reason": reason})
            continue
        path = (
            fields[0]
            if fields[0].startswith("/")
            else line["file"].rpartition("/")[0] + "/" + fields[0]
        )
        image_ordinals = images_by_split[line["split"]]
        row = {
            **line,
            "path": path,
            "image_ord": image_ordinals.setdefault(path, len(image_ordinals)),
            "box_no": 0,
            "label": None,
            **NULL_BOX,
        }
        if fields[1]:
            n_boxes[line["split"], path] += 1
            row |= {
                "box_no": n_boxes[line["split"], path],
                "label": labels[fields[5]],
                **box(*map(int, fields[1:5])),
            }
        accepted.append(row)
    return accepted, rejected


class _VocParseError(Exception):
    pass


def _parse_voc_child(
    parent: ElementTree.Element, name: str, parse=None, status: str = "illegal_value"
):
    child = parent.find(name)
    if child is None:
        raise _VocParseError("missing_element", name)
    if parse and parse(child.text or "") is None:
        raise _VocParseError(status, name)
    return parse(child.text) if parse else child


def parse_voc_file(content: str) -> dict:
    objects = []
    try:
        for obj in ElementTree.fromstring(content.encode()).findall("object"):
            flags = {
                flag: _parse_voc_child(obj, flag, whole_number) != 0
                for flag in ("truncated", "difficult")
            }
            label = _parse_voc_child(obj, "name", VOC_LABELS.get, "unknown_class")
            bndbox = _parse_voc_child(obj, "bndbox")
            coords = [
                _parse_voc_child(bndbox, tag, finite_number) - 1
                for tag in ("xmin", "ymin", "xmax", "ymax")
            ]
            objects.append(
                {"box_no": len(objects) + 1, "label": label, **flags, **box(*coords)}
            )
    except ElementTree.ParseError:
        return {"status": "bad_xml", "box_no": None, "element": None}
    except _VocParseError as error:
        return {
            "status": error.args[0],
            "box_no": len(objects) + 1,
            "element": error.args[1],
        }
    return {"status": "ok", "box_no": None, "element": None, "objects": objects}


def parse_voc_dataset(files: dict[str, str]) -> Iterator[dict]:
    placeholder = {
        "box_no": 0,
        "label": None,
        "truncated": None,
        "difficult": None,
        **NULL_BOX,
    }
    for path, content in files.items():
        for line_no, line in enumerate(
            split_lines(content) if "/ImageSets/Main/" in path else [], 1
        ):
            for key in line.split()[:1]:
                parsed = parse_voc_file(files.get(f"voc/Annotations/{key}.xml", ""))
                for obj in (
                    (parsed["objects"] or [placeholder])
                    if parsed["status"] == "ok"
                    else []
                ):
                    yield {
                        "set_name": path.split("/")[-1][:-4],
                        "line_no": line_no,
                        "image_key": key,
                        **obj,
                    }


def parse_coco_dataset(files: dict[str, str]) -> Iterator[dict]:
    for path, content in files.items():
        try:
            document = json.loads(content)
        except json.JSONDecodeError:
            continue
        names = {
            category["id"]: category["name"]
            for category in document.get("categories", [])
        }
        boxes_by_image = defaultdict(list)
        for ann_no, ann in enumerate(document.get("annotations", []), 1):
            bbox = ann.get("bbox")
            is_box = (
                isinstance(bbox, list)
                and len(bbox) == 4
                and all(type(n) in (int, float) for n in bbox)
            )
            if (
                is_box
                and min(bbox[2:]) >= 1
                and not ann.get("iscrowd")
                and ann.get("category_id") in names
            ):
                x, y, w, h = bbox
                class_fields = {
                    "label": sorted(names).index(ann["category_id"]),
                    "class_name": names[ann["category_id"]],
                }
                boxes_by_image[ann["image_id"]].append(
                    {"ann_no": ann_no, **class_fields, **box(x, y, x + w, y + h)}
                )
        for image_id, image in {
            image["id"]: image for image in document.get("images", [])
        }.items():
            for row in boxes_by_image[image_id] or [
                {"ann_no": 0, "label": None, "class_name": None, **NULL_BOX}
            ]:
                set_name = path.partition("instances_")[2][:-5]
                yield {
                    "set_name": set_name,
                    "image_id": image_id,
                    "n_classes": len(names),
                    **image,
                    **row,
                }


def parse_open_images_classes(files: dict[str, str], edition: str) -> list[dict]:
    pairs = [
        fields_of(line)[:2]
        for line in split_lines(files[f"oid/{edition}/classes.csv"])
        if line.strip()
    ]
    if edition == "v3":
        pairs = [
            (code, dict(pairs).get(code))
            for code in split_lines(files["oid/v3/trainable.txt"])
            if code.strip()
        ]
    return [
        {
            "edition": edition,
            "label": label,
            "code": code,
            "class_name": name and re.sub("[\"'`]", "", name),
        }
        for label, (code, name) in enumerate(pairs)
    ]


def parse_hierarchy_nodes(files: dict[str, str], edition: str) -> list[dict]:
    nodes = []

    def visit(node: dict, parent_no: int | None, depth: int) -> None:
        row = {
            "edition": edition,
            "node_no": len(nodes),
            "code": node["LabelName"],
            "parent_no": parent_no,
            "depth": depth,
        }
        nodes.append(row)
        for child in node.get("Subcategory", []):
            visit(child, row["node_no"], depth + 1)
        row["n_below"] = len(nodes) - row["node_no"] - 1

    visit(json.loads(files[f"oid/{edition}/hierarchy.json"]), None, 0)
    return nodes


def get_subtree_codes(nodes: list[dict], code: str) -> list[str]:
    """Return the distinct codes, in preorder, of the subtree rooted at the first node matching ``code``."""
    root = next(node for node in nodes if node["code"] == code)
    return list(
        dict.fromkeys(
            node["code"] for node in nodes[root["node_no"] :][: root["n_below"] + 1]
        )
    )


def parse_open_images_boxes(
    lines: list[dict], files: dict[str, str], images: list[dict], edition: str
) -> Iterator[dict]:
    labels = {
        row["code"]: row["label"] for row in parse_open_images_classes(files, edition)
    }
    sizes = {
        image["path"]: (image["width"] or 0, image["height"] or 0) for image in images
    }
    data_lines = [
        line
        for line in lines
        if line["edition"] == edition and line["line_no"] > 1 and line["line"].strip()
    ]
    validation_ids = {
        fields_of(line["line"])[0] for line in data_lines if line["kind"] == "val_ids"
    }
    for line in data_lines:
        fields = fields_of(line["line"])
        coords = [finite_number(field) for field in fields[4:8]]
        width, height = sizes.get(f"data/images/{fields[0]}.jpg", (0, 0))
        if (
            line["kind"] == "val_ids"
            or len(coords) < 4
            or None in coords
            or min(width, height) <= 0
        ):
            continue
        x1 = coords[0] * width
        x2 = coords[1] * width
        y1 = coords[2] * height
        y2 = coords[3] * height
        if fields[2] in labels and round(x1) < round(x2) and round(y1) < round(y2):
            split = "validation" if fields[0] in validation_ids else line["kind"]
            image = {
                "split": split,
                "image_key": fields[0],
                "width": width,
                "height": height,
            }
            yield {
                **line,
                **image,
                "code": fields[2],
                "label": labels[fields[2]],
                **box(x1, y1, x2, y2),
            }
