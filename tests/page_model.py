"""Slow reference parser that derives a job board page's expected output from a full element tree."""

import json
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from hirescope.functions.labels import CONTRACT_CODES
from hirescope.schemas import BOARD_OFFERS

TERM_KINDS = ("contrat", "experience", "etudes", "time")


class TreeBuilder(HTMLParser):
    """HTML tree builder in which an end tag closes its element and any unclosed descendants."""

    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag, attrs):
        node = SubElement(
            self.path[-1], tag, {key: value or "" for key, value in attrs[::-1]}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag in ("script", "style"):
            parent.set("code", parent.get("code", "") + data)
        else:
            SubElement(parent, "#text").text = data


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def below(root, selector):
    """Return descendants matching a CSS selector (tags, classes and spaces only), in document order."""
    matches = [root]
    for tag, *required_classes in (step.split(".") for step in selector.split()):
        descendants = {
            node
            for ancestor in matches
            for node in ancestor.iter()
            if node is not ancestor
        }
        candidates = (
            node
            for node in root.iter(tag or None)
            if set(required_classes) <= classes(node)
        )
        matches = [node for node in candidates if node in descendants]
    return matches


def classes(node):
    return set(node.get("class", "").split())


def first_nonblank_text(*candidates):
    """Return the first non-blank string with its whitespace collapsed, or None."""
    texts = (" ".join(value.split()) for value in candidates if isinstance(value, str))
    return next(filter(None, texts), None)


def extract_text(nodes):
    return first_nonblank_text("".join(nodes[0].itertext())) if nodes else None


def meta(root, name):
    tags = [
        tag
        for attr in ("name", "property")
        for tag in root.iter("meta")
        if tag.get(attr) == name
    ]
    return first_nonblank_text(tags[0].get("content")) if tags else None


def get_nested_value(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def loads_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def parse_page(raw_row):
    """Return a raw fetch row extended with every field the library derives from it."""
    has_page = raw_row["status"] in (200, 202) and raw_row["html"] is not None
    root = parse_html(raw_row["html"] if has_page else "")
    body_classes = next(map(classes, root.iter("body")), set())
    is_offer = any(class_name.startswith("paged-") for class_name in body_classes)
    page_types = {
        "offer": is_offer,
        "404": "error404" in body_classes,
        "waf": has_page,
        None: True,
    }
    page = (
        raw_row
        | _parse_offer(root)
        | {"page_type": next(filter(page_types.get, page_types))}
    )
    outcomes = {
        "error": page["page_type"] == "waf" or (is_offer and page["is_flawed"]),
        "parsed": is_offer and page["titre"],
        "not_found": True,
    }
    meta_fields = {
        "meta_description": meta(root, "description"),
        "og_title": meta(root, "og:title"),
    }
    return page | meta_fields | {"outcome": next(filter(outcomes.get, outcomes))}


def to_offer_json(page):
    """Return the JSON Lines record for a parsed page, as a dict."""
    offer = {column: page.get(column) for column in ("run_id", *BOARD_OFFERS.names)}
    return offer | {
        "id": str(page["offer_id"]),
        "source": "lindustrie_recrute",
        "accessible_th": False,
        "raw_data": page["posting"] or "{}",
        **dict.fromkeys(
            ("date_creation", "date_modification"), page["date_publication"]
        ),
    }


def _parse_offer(root):
    scripts = [
        tag for tag in root.iter("script") if tag.get("type") == "application/ld+json"
    ]
    blocks = [loads_or_none(tag.get("code", "")) for tag in scripts]
    first_items = [
        block[0] if block and isinstance(block, list) else block for block in blocks
    ]
    is_posting = [
        get_nested_value(item, "@type") in ("JobPosting", "jobPosting")
        for item in first_items
    ]
    posting_index = is_posting.index(True) if any(is_posting) else None
    posting = {} if posting_index is None else first_items[posting_index]

    def get_json_text(path):
        return (
            value if isinstance(value := get_nested_value(posting, path), str) else ""
        )

    def get_html_text(selector):
        return extract_text(below(root, selector)) or ""

    def has_nonempty_value(key, value_type):
        return isinstance(posting.get(key), value_type) and bool(posting[key])

    terms = {
        next(
            (kind for kind in TERM_KINDS if kind in classes(icons[0])), None
        ): extract_text(divs)
        for block in below(root, ".offer-datas")
        if (icons := below(block, ".uimm-icon")) and (divs := below(block, "div"))
    }
    card_items = below(root, ".offer-card__datas-item")
    salary_texts = [
        extract_text([item]) or ""
        for item in card_items
        if below(item, ".uimm-icon.salaire")
    ]
    reference_parts = re.split(
        "(?i)ref *:", get_html_text(".offer-details__metas .ref"), maxsplit=1
    )[1:]
    location = get_html_text(".offer-details__where").split(" - ", 1)[-1]
    location_codes = re.findall(r"\(([0-9]+)\)", location)
    departement_codes = [code[:-3] for code in location_codes if len(code) in (5, 6)]
    departement_codes += [code for code in location_codes if len(code) in (2, 3)]
    town, postcode, region = (
        get_json_text(f"jobLocation.address.{key}")
        for key in ("addressLocality", "postalCode", "addressRegion")
    )
    contract_label = first_nonblank_text(
        terms.get("contrat"), get_json_text("employmentType")
    )
    contract_code = CONTRACT_CODES.get(str(contract_label).lower())
    error_flags = (
        [] in blocks[:posting_index],
        not isinstance(posting.get("hiringOrganization", {}), dict),
        has_nonempty_value("jobLocation", list),
        has_nonempty_value("employmentType", list) and not terms.get("contrat"),
        has_nonempty_value("identifier", str)
        and not first_nonblank_text(*reference_parts),
    )
    headings = get_html_text("h1.offer-details__title"), get_html_text("h1")
    company = get_html_text(".offer-details__where .company")
    return {
        "n_blocks": len(blocks),
        "block_index": posting_index,
        "posting": None if posting_index is None else json.dumps(posting),
        "is_flawed": any(error_flags),
        "titre": first_nonblank_text(
            get_json_text("title"), get_json_text("name"), *headings
        ),
        "description": first_nonblank_text(
            get_json_text("description"), get_html_text(".offer-detail_content")
        ),
        "nom_acheteur": first_nonblank_text(
            get_json_text("hiringOrganization.name"), company
        ),
        "reference_interne": first_nonblank_text(
            *reference_parts, get_json_text("identifier.name")
        ),
        "date_publication": get_json_text("datePosted")[:10] or None,
        "lieu_travail_libelle": first_nonblank_text(
            location, postcode and f"{town} ({postcode})", town
        ),
        "code_departement": [*departement_codes, postcode[:2] or None][0],
        "region": first_nonblank_text(region),
        "type_contrat": contract_code,
        "type_contrat_libelle": contract_label,
        "alternance": contract_code == "ALT",
        "nature_contrat": terms.get("time"),
        "experience_libelle": first_nonblank_text(
            terms.get("experience"), get_json_text("experienceRequirements")
        ),
        "qualification_libelle": first_nonblank_text(
            terms.get("etudes"), get_json_text("educationRequirements")
        ),
        "salaire_libelle": first_nonblank_text(
            *(text for text in salary_texts if text.lower() != "selon profil")
        ),
    }
