"""Licence notices and texts in the SPDX template markup.

``<<beginOptional>> ... <<endOptional>>`` may be left out.
``<<var;name="..";match="..">>`` stands for what its pattern allows: ``.{0,N}`` for up to N
words, ``.*`` for any, and any other pattern for words that fit it when joined by spaces.
"""

# label, weight of a match as evidence (0 to 1), template
PHRASES = [
    ("mit", 0.5, "mit license"),
    ("apache", 0.5, "apache license"),
    ("gpl", 0.5, "general public license"),
]

NOTICES = [
    ("apache", 0.9, """Licensed under the Apache License, Version <<var;name="version";match=".{1,2}">>"""),
    ("mit", 0.9, """<<beginOptional>>This <<var;name="work";match=".{1,3}">> is <<endOptional>>
        <<beginOptional>>released <<endOptional>><<beginOptional>>licensed <<endOptional>>under the <<beginOptional>>terms of the <<endOptional>>MIT license"""),
    ("gpl", 0.9, """licensed under the <<beginOptional>>terms of the <<endOptional>><<beginOptional>>GNU <<endOptional>>
        <<beginOptional>>Lesser <<endOptional>><<beginOptional>>Affero <<endOptional>>General Public License"""),
    ("gpl", 1.0, """This program is free software<<beginOptional>>: you<<endOptional>><<beginOptional>>; you<<endOptional>> can redistribute it
        and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"""),
    ("cc-by", 0.9, "licensed under <<beginOptional>>a <<endOptional>>CC BY <<var;name=\"version\";match=\".{0,1}\">> 0"),
    ("cc-by", 0.9, "Creative Commons Attribution <<var;name=\"version\";match=\".{0,2}\">> International License"),
    ("cc-by-sa", 0.9, "licensed under <<beginOptional>>a <<endOptional>>CC BY-SA"),
    ("cc-by-nc", 0.9, "licensed under <<beginOptional>>a <<endOptional>>CC BY-NC"),
    ("cc-by-nd", 0.9, "licensed under <<beginOptional>>a <<endOptional>>CC BY-ND"),
]

# What each licence grants, and the disclaimer that ends it.
GRANTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="software";match=".{1,12}">> to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice <<beginOptional>>(including the next paragraph) <<endOptional>>shall be included in
        all copies or substantial portions of the Software.""",
    "isc": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<beginOptional>>1. <<endOptional>>Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2. <<endOptional>>
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
}
DISCLAIMERS = {
    "mit": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var;name="holder";match=".{1,20}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";match=".{1,20}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name="liable";match=".{1,20}">> BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd": """<<beginOptional>><<beginOptional>>3. <<endOptional>>Neither the name of <<var;name="organization";match=".{1,30}">> may be used to
        endorse or promote products derived from this software without specific prior written permission. <<endOptional>>
        THIS SOFTWARE IS PROVIDED BY <<var;name="holder";match=".{1,20}">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
        NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
        <<var;name="liable";match=".{1,20}">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
        (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}

# A grant alone is weaker evidence than a licence that is whole to its last word.
TEXTS = [(label, 0.8, grant) for label, grant in GRANTS.items()]
TEXTS += [(label, 1.0, f"{grant} {DISCLAIMERS[label]}") for label, grant in GRANTS.items()]
