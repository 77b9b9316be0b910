"""License scans: find texts and lines that are known licenses or license statements.

Both sides are brought to one canonical spelling and compared by digest, so that letter case, punctuation,
copyright lines and equivalent spellings don't matter.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import texts

#: Spellings that mean the same in a license, as they read without punctuation.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
             "merchantibility": "merchantability", "version ": "v", " v ": " v", "https": "http"}

#: Names under which licenses are cited.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: Sentences that put a text under a license.
STATEMENTS = ["{}", "Licensed under {}", "Licensed under the {}", "Licensed under the {} (the \"License\")", "Released under {}", "Released under the {}",
              "Distributed under the {}", "This work is licensed under {}", "This work is licensed under the {}",
              "This work is licensed under a {}", "SPDX-License-Identifier: {}"]

WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
            "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
            "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
            "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
            "THE USE OR OTHER DEALINGS IN THE SOFTWARE.")

CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met: {}Redistributions of source code must retain the above copyright notice, "
              "this list of conditions and the following disclaimer. {}Redistributions in binary form must reproduce the "
              "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
              "other materials provided with the distribution. ")
ENDORSEMENT = ("{}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
               "products derived from this software without specific prior written permission. ")
DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
              "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
              "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
              "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
              "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
              "DAMAGE.")

#: Names that are also words or parts of names, so a line of them alone names no license.
AMBIGUOUS = ["MIT", "ISC"]

#: Short license texts, without their copyright lines; they often stand under a heading.
TEXTS = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software. " + WARRANTY),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
            "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
            "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
            "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "BSD-2-Clause": CONDITIONS + DISCLAIMER,
    "BSD-3-Clause": CONDITIONS + ENDORSEMENT + DISCLAIMER,
}

#: Headings of these texts besides the names.
HEADINGS = {"BSD-2-Clause": ["BSD License", "FreeBSD License"], "BSD-3-Clause": ["BSD License", "Modified BSD License"]}

#: Licenses whose texts are files in ``license_texts`` and bring their own headings.
LONG_TEXTS = ["Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "CC0-1.0"]
TERMS_END = "END OF TERMS AND CONDITIONS"
#: The GPL 2 was printed with each of these addresses.
ADDRESS = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
OLD_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]

#: Lines that say who holds the copyright, not sentences of a license that wrap before "copyright" or list items "(c)".
COPYRIGHT_LINE = (
    r"(?m)^[ \t]*(copyright(?![ \t]*$|[.,;:\"'/-]|[ \t]+(and|or|are|is|if|in|on|to|for|disclaimers?|doctrines?|holders?|"
    r"interests?|laws?|licen[sc]es?|lines?|notices?|owners?|ownership|permissions?|protection|statements?|treaty|"
    r"the software)\b)\b.*|©.*|\(c\)(?![ \t]*(you must|under)\b).*|all rights reserved\.?[ \t]*)$")

#: Who gives no warranty or endorsement differs from copy to copy.
PARTIES = (r"\b(neither the name of|this software is provided by|in no event shall) .{1,200}? "
           r"(nor the names of its contributors|as is|be liable)\b")


def canonical(text: Column) -> Column:
    """Lower case without copyright lines, punctuation and the parties of disclaimers, in one spelling."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for one, other in SPELLINGS.items():
        text = F.replace(text, F.lit(one), F.lit(other))
    return F.trim(F.regexp_replace(F.regexp_replace(text, " +", " "), PARTIES, "$1 $2"))


def whole_texts() -> list[tuple[str, str]]:
    """Each known license text in its usual forms, with its license."""
    found = []
    for license_, text in TEXTS.items():
        names = [f"{the}{name}{short} " for name in NAMES[license_] + HEADINGS.get(license_, [])
                 for the in ("", "The ") for short in ("", f" ({license_})")]
        numbered = {text.format(*marks) for marks in (("", "", ""), ("1. ", "2. ", "3. "))}
        found += [(heading + form, license_) for heading in ["", *names] for form in numbered]
    for license_ in LONG_TEXTS:
        text = files("shelfscope.llm").joinpath("license_texts", f"{license_}.txt").read_text("utf-8")
        forms = [text]
        if license_ == "GPL-2.0":
            forms += [text.replace(ADDRESS, old).replace("GNU Lesser", kind) for old in [ADDRESS, *OLD_ADDRESSES]
                      for kind in ("GNU Lesser", "GNU Library")]
        # The advice on how to apply a license is often left out.
        terms = [form.split(TERMS_END)[0] for form in forms if TERMS_END in form]
        found += [(form, license_) for form in [*forms, *terms, *(t + TERMS_END for t in terms)]]
    return found


def known_digests(spark: SparkSession, more_texts: DataFrame | None = None) -> DataFrame:
    """``digest`` and ``license`` of every known text and statement: a few hundred rows and those of ``more_texts``."""
    rows = [(s.format(name), license_) for license_, names in NAMES.items() for name in names for s in STATEMENTS
            if s != "{}" or name not in AMBIGUOUS]
    known = spark.createDataFrame(rows + whole_texts(), "text string, license string")
    if more_texts is not None:
        known = known.union(more_texts.select("text", "license"))
    return known.select(F.md5(canonical(F.col("text"))).alias("digest"), "license").distinct()


def find_licenses(docs: DataFrame, more_texts: DataFrame | None = None) -> DataFrame:
    """Each document's ``doc_id``, ``licenses`` (sorted) and whether its ``whole_text`` is a license.

    The whole text and each of its lines are looked up.  Null and empty texts have no license; repeated
    rows are looked up one by one.  The Creative Commons BY licenses are known by name only; ``more_texts``
    (``text``, ``license``) adds whole texts of these or other licenses.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), text.alias("part"))),
                     F.transform(F.split(text, "\n"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))
    rows = texts(docs).withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", F.inline(parts))
    found = rows.select("doc_id", "row", "whole", F.md5(canonical(F.col("part"))).alias("digest")).join(
        F.broadcast(known_digests(docs.sparkSession, more_texts)), "digest", "left")
    return found.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.max(F.col("whole") & F.col("license").isNotNull()).alias("whole_text")).drop("row")
