"""Binds the records of one XML document, which is fed piece by piece."""

from __future__ import annotations

import xml.parsers.expat

_UNFINISHED = xml.parsers.expat.errors.codes[xml.parsers.expat.errors.XML_ERROR_NO_ELEMENTS]


class RecordParser:
    """Collects the texts of the named children of each ``row_tag`` element, as tuples, in ``found``.

    The last child of a name wins, a record within a record is one of its
    children, and a child's text holds that of the elements inside it.  Anything
    that is not well-formed raises ``ValueError`` with the document's ``path``, and
    so does another root element than ``root_tag``, if given.
    """

    def __init__(self, path: str, row_tag: str, names: list[str], root_tag: str | None = None):
        self.path, self.found = path, []
        found, wanted = self.found, set(names)
        # Depth of the open element and of the open record, which is 0 outside of one.
        depth, record_depth, record, text = 0, 0, {}, None
        root, mine, more = None, True, True

        def start(name, _attributes):
            nonlocal depth, record_depth, record, text, root
            if not depth:
                root = name
                if root_tag and name != root_tag:
                    raise ValueError(f"{path}: root element <{name}>, expected <{root_tag}>")
            depth += 1
            if record_depth:
                if depth == record_depth + 1 and name in wanted:
                    text = []
            elif name == row_tag and more:
                record_depth, record = depth, {}

        def end(name):
            nonlocal depth, record_depth, text, mine
            if record_depth:
                if depth == record_depth:
                    if mine:
                        found.append(tuple([record.get(n) for n in names]))
                    record_depth, mine = 0, True
                elif text is not None and depth == record_depth + 1:
                    record[name] = "".join(text)
                    text = None
            depth -= 1

        def characters(data):
            if text is not None:
                text.append(data)

        def disown():
            nonlocal mine
            mine = not record_depth

        def stop():
            nonlocal more
            more = False

        #: Leaves out the record that is open now.
        self.disown = disown
        #: Leaves out all records that start from now on.
        self.stop = stop
        #: Whether a record is open that will be found.
        self.in_record = lambda: record_depth > 0 and mine
        self._open_root = lambda: root if depth else None
        self._parser = parser = xml.parsers.expat.ParserCreate()
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters

    def feed(self, data: bytes, final: bool = False) -> None:
        """Parse the next piece of the document, or the end of it."""
        try:
            self._parser.Parse(data, final)
        except xml.parsers.expat.ExpatError as error:
            if error.code == _UNFINISHED and self._open_root():
                raise ValueError(f"{self.path}: the root element <{self._open_root()}> is not closed") from None
            raise ValueError(f"{self.path}: not a well-formed XML document: {error}") from None

    def catch_up(self) -> None:
        """Report all that was fed: the parser may hold back the end of it until more comes."""
        self._parser.SetReparseDeferralEnabled(False)
        self.feed(b"")
        self._parser.SetReparseDeferralEnabled(True)

    def take(self) -> list[tuple]:
        """The records found since the last call."""
        records = self.found[:]
        self.found.clear()
        return records
