"""License scanning templates as `license, text` rows. A license can have multiple templates."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, regexp_replace

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers of common licenses, mapped to the names used in license notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

# Standard headers or grant clauses, as published by each license's steward.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {} Public License as published by the Free Software Foundation, either version {}"
    " of the License, or (at your option) any later version."
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution. {}This software is provided by the copyright"
    ' holders and contributors "as is" and any express or implied warranties, including, but not'
    " limited to, the implied warranties of merchantability and fitness for a particular purpose"
    " are disclaimed. In no event shall the copyright holder or contributors be liable for any"
    " direct, indirect, incidental, special, exemplary, or consequential damages (including, but"
    " not limited to, procurement of substitute goods or services; loss of use, data, or profits;"
    " or business interruption) however caused and on any theory of liability, whether in"
    " contract, strict liability, or tort (including negligence or otherwise) arising in any way"
    " out of the use of this software, even if advised of the possibility of such damage."
)
LICENSE_HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed"
        ' to in writing, software distributed under the License is distributed on an "AS IS"'
        " basis, without warranties or conditions of any kind, either express or implied. See the"
        " License for the specific language governing permissions and limitations under the"
        " License."
    ),
    "BSD-2-Clause": BSD_GRANT.format(""),
    "BSD-3-Clause": BSD_GRANT.format(
        "3. Neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior"
        " written permission. "
    ),
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in"
        " all copies or substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def common_templates(spark: SparkSession) -> DataFrame:
    """Return the headers, one-line notices and SPDX tags of common licenses."""
    templates = list(LICENSE_HEADERS.items())
    for spdx_id, names in LICENSE_NAMES.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, notice.format(name))
            for name in names
            for notice in NOTICE_TEMPLATES
        ]
    templates_json = json.dumps(
        [{"license": spdx_id, "text": text} for spdx_id, text in templates]
    )
    parsed = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read templates from a directory of `<license>.txt` files, such as the SPDX license list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(license_id.alias("license"), col("value").alias("text"))
