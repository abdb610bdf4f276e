"""License scans: ordered signature rules over normalised words.

A text is reduced to its words, so that punctuation, case and line breaks don't matter. Every rule has
keywords, one for each way to write the notice at least, and its expression is tried only where one of
them occurs. SPDX tags are read as expressions of identifiers. Detections are then resolved: a
detection inside the interval of one of higher priority is suppressed, so that "GNU Lesser General
Public License" isn't also reported as the GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame

from shelfcast.llm.common import map_text

#: What a word consists of, once A-Z is in lower case: digits, letters and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that are always reported, wherever their words stand one after the other.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Rule:
    """`pattern` runs over words joined by single spaces, if one of `keywords` occurs; a higher priority wins."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    confidence: float


#: Hand-written signatures: label, expression over words, keywords, confidence. Earlier rules win.
SIGNATURES = [
    # full texts and their telling sentences
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby", 1.0),
    ("mit-0", "mit no attribution|mit 0 licen[cs]e", "mit", 0.95),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided", "hereby", 1.0),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)", "hereby", 0.95),
    ("bsd-4-clause", "redistribution and use in source and binary forms .{0,1500}all advertising materials mentioning features", "redistribution", 1.0),
    ("bsd-3-clause", "redistribution and use in source and binary forms .{0,1500}neither the name of", "redistribution", 1.0),
    ("bsd-2-clause", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 0.9),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 1.0),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", "liable", 0.95),
    ("boost-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "hereby", 1.0),
    ("wtfpl", "do what the fuck you want to( public licen[cs]e)?|wtfpl", "fuck|wtfpl", 1.0),
    ("openssl", "this product includes software developed by the openssl project", "openssl", 0.95),
    ("hpnd", "historical permission notice and disclaimer", "historical", 0.95),
    ("json", "the software shall be used for good not evil", "evil", 1.0),
    ("beerware", "beer ?ware( licen[cs]e)?|you can buy me a beer in return", "beer|beerware", 0.95),
    ("postgresql", "postgresql licen[cs]e", "postgresql", 0.95),
    ("curl", "curl licen[cs]e", "curl", 0.8),
    ("icu", "icu licen[cs]e|unicode inc license agreement data files and software", "icu|unicode", 0.9),
    ("unicode-dfs", "unicode (terms of use|dfs|licen[cs]e v3)", "unicode", 0.9),
    ("x11", "x11 licen[cs]e|x consortium licen[cs]e", "x11|consortium", 0.9),
    ("ncsa", "university of illinois (ncsa )?open source licen[cs]e", "illinois", 0.95),
    ("psf-2.0", "python software foundation licen[cs]e( version 2)?|psf licen[cs]e", "python|psf", 0.95),
    ("php-3.01", "php licen[cs]e version 3 01", "php", 0.95),
    ("php-3.0", "php licen[cs]e( version 3 0)?", "php", 0.85),
    ("ruby", "ruby licen[cs]e|same terms as ruby", "ruby", 0.85),
    ("perl-5", "same terms as perl( 5)?( itself)?", "perl", 0.9),
    ("vim", "vim licen[cs]e", "vim", 0.9),
    ("imagemagick", "imagemagick licen[cs]e", "imagemagick", 0.95),
    ("libpng", "libpng licen[cs]e|png reference library licen[cs]e", "libpng|png", 0.9),
    ("ijg", "independent jpeg group s? ?software|ijg licen[cs]e", "jpeg|ijg", 0.85),
    ("ftl", "freetype (project )?licen[cs]e", "freetype", 0.95),
    ("ofl-1.0", "sil open font licen[cs]e( version| v)? 1 0|ofl 1 0", "sil|ofl", 0.95),
    ("ofl-1.1", "sil open font licen[cs]e(( version| v)? 1 1)?|ofl 1 1", "sil|ofl", 0.95),
    ("ubuntu-font-1.0", "ubuntu font licen[cs]e", "ubuntu", 0.95),
    ("bitstream-vera", "bitstream vera (fonts )?(copyright|licen[cs]e)", "bitstream", 0.95),
    ("artistic-2.0", "artistic licen[cs]e (version )?2( 0)?", "artistic", 0.95),
    ("artistic-1.0", "artistic licen[cs]e( (version )?1( 0)?)?", "artistic", 0.85),
    ("ms-pl", "microsoft public licen[cs]e|ms pl licen[cs]e", "microsoft|ms", 0.95),
    ("ms-rl", "microsoft reciprocal licen[cs]e", "microsoft", 0.95),
    ("apsl-2.0", "apple public source licen[cs]e( version)?( 2 0)?", "apple", 0.95),
    ("ipl-1.0", "ibm public licen[cs]e", "ibm", 0.95),
    ("cpl-1.0", "common public licen[cs]e( version)?( 1 0)?", "common", 0.95),
    ("cpal-1.0", "common public attribution licen[cs]e", "attribution", 0.95),
    ("cddl-1.1", "common development and distribution licen[cs]e (cddl )?(version )?1 1|cddl 1 1", "common|cddl", 0.95),
    ("cddl-1.0", "common development and distribution licen[cs]e|cddl( 1 0)?", "common|cddl", 0.9),
    ("osl-3.0", "open software licen[cs]e( version| v)?( 3 0)?", "software", 0.9),
    ("afl-3.0", "academic free licen[cs]e( version| v)?( 3 0)?", "academic", 0.95),
    ("ecl-2.0", "educational community licen[cs]e( version)?( 2 0)?", "educational", 0.95),
    ("upl-1.0", "universal permissive licen[cs]e", "universal", 0.95),
    ("bsl-1.1", "business source licen[cs]e( version)?( 1 1)?", "business", 0.95),
    ("sspl-1.0", "server side public licen[cs]e|sspl", "server|sspl", 0.95),
    ("elastic-2.0", "elastic licen[cs]e( version)?( 2 0)?", "elastic", 0.95),
    ("commons-clause", "commons clause (licen[cs]e )?condition", "clause", 0.95),
    ("polyform-nc", "polyform noncommercial licen[cs]e", "polyform", 0.95),
    ("polyform-sb", "polyform small business licen[cs]e", "polyform", 0.95),
    ("confluent-1.0", "confluent community licen[cs]e", "confluent", 0.95),
    ("hippocratic", "hippocratic licen[cs]e", "hippocratic", 0.95),
    ("openrail", "((big ?science|creativeml|big ?code) )?(open ?)?rail( m| s)? licen[cs]e|openrail( m)?", "rail|openrail", 0.9),
    ("odc-by", "open data commons attribution licen[cs]e|odc by", "commons|odc", 0.95),
    ("odbl", "open (data commons open )?database licen[cs]e|odbl", "database|odbl", 0.95),
    ("pddl", "public domain dedication and licen[cs]e|pddl", "dedication|pddl", 0.95),
    ("cdla-permissive", "community data licen[cs]e agreement permissive", "community", 0.95),
    ("cdla-sharing", "community data licen[cs]e agreement sharing", "community", 0.95),
    ("ogl-uk-3.0", "open government licen[cs]e( v3 0| version 3 0)?", "government", 0.9),
    ("etalab-2.0", "licence ouverte( open licence)?|etalab", "ouverte|etalab", 0.9),
    ("dl-de-by-2.0", "datenlizenz deutschland namensnennung", "datenlizenz", 0.95),
    ("dl-de-zero-2.0", "datenlizenz deutschland zero", "datenlizenz", 0.95),
    ("cecill-b", "cecill b", "cecill", 0.95),
    ("cecill-c", "cecill c", "cecill", 0.95),
    ("cecill-2.1", "cecill( 2 1)?", "cecill", 0.9),
    ("mulan-psl-2", "mulan (permissive software licen[cs]e|psl)( v2| version 2)?", "mulan", 0.95),
    ("blue-oak-1.0", "blue oak model licen[cs]e", "oak", 0.95),
    ("free-art-1.3", "free art licen[cs]e|licence art libre", "art", 0.9),
    ("wikipedia-gfdl", "text is available under the creative commons attribution share ?alike licen[cs]e", "wikipedia|creative", 0.9),
    # further licenses by name
    ("aal", "attribution assurance licen[cs]e", "assurance", 0.95),
    ("adobe-2006", "adobe systems incorporated source code licen[cs]e", "adobe", 0.95),
    ("adobe-glyph", "adobe glyph list licen[cs]e", "glyph", 0.95),
    ("aladdin", "aladdin (ghostscript )?free public licen[cs]e", "aladdin", 0.95),
    ("aml", "apple mit licen[cs]e", "apple", 0.9),
    ("antlr-pd", "antlr (2 )?software rights notice", "antlr", 0.95),
    ("apl-1.0", "adaptive public licen[cs]e", "adaptive", 0.95),
    ("arphic-1999", "arphic public licen[cs]e", "arphic", 0.95),
    ("bittorrent-1.1", "bittorrent open source licen[cs]e", "bittorrent", 0.95),
    ("blessing", "may you do good and not evil", "evil", 0.95),
    ("bsd-protection", "bsd protection licen[cs]e", "bsd", 0.95),
    ("bsd-3-clause-clear", "(clear bsd|bsd 3 clause clear)( licen[cs]e)?", "bsd", 0.95),
    ("bsd-2-clause-patent", "bsd (2 clause )?(plus )?patent( licen[cs]e)?", "bsd", 0.9),
    ("bsd-3-clause-no-nuclear", "not designed licensed or intended for use in the design construction operation or maintenance of any nuclear facility", "nuclear", 0.9),
    ("bzip2-1.0.6", "bzip2 licen[cs]e|this program bzip2 the associated library libbzip2", "bzip2", 0.95),
    ("caldera", "caldera (international )?licen[cs]e", "caldera", 0.9),
    ("catosl-1.1", "computer associates trusted open source licen[cs]e", "trusted", 0.95),
    ("cc-pddc", "creative commons public domain dedication and certification|copyright only dedication based on united states law", "certification|dedication", 0.95),
    ("cern-ohl-p-2.0", "cern open hardware licen[cs]e( version 2| v2)? permissive|cern ohl p( v2| 2 0)?", "cern", 0.95),
    ("cern-ohl-w-2.0", "cern open hardware licen[cs]e( version 2| v2)? weakly reciprocal|cern ohl w( v2| 2 0)?", "cern", 0.95),
    ("cern-ohl-s-2.0", "cern open hardware licen[cs]e( version 2| v2)? strongly reciprocal|cern ohl s( v2| 2 0)?", "cern", 0.95),
    ("cern-ohl-1.2", "cern (open hardware licen[cs]e|ohl)(( version| v)? ?1 2)?", "cern", 0.9),
    ("clartistic", "clarified artistic licen[cs]e", "clarified", 0.95),
    ("cnri-python", "cnri (open source )?licen[cs]e agreement", "cnri", 0.95),
    ("condor-1.1", "condor public licen[cs]e", "condor", 0.95),
    ("copyleft-next", "copyleft next( 0 3 [01])?", "copyleft", 0.9),
    ("cpol-1.02", "code project open licen[cs]e|cpol( 1 02)?", "project|cpol", 0.95),
    ("cua-opl-1.0", "cua office public licen[cs]e", "cua", 0.95),
    ("d-fsl-1.0", "deutsche freie software lizenz|german free software licen[cs]e", "lizenz|german", 0.95),
    ("design-science", "design science licen[cs]e", "design", 0.95),
    ("ecos-2.0", "ecos licen[cs]e( version)?( 2 0)?", "ecos", 0.9),
    ("efl-2.0", "eiffel forum licen[cs]e", "eiffel", 0.95),
    ("egenix", "egenix com public licen[cs]e", "egenix", 0.95),
    ("entessa", "entessa public licen[cs]e", "entessa", 0.95),
    ("erlpl-1.1", "erlang public licen[cs]e", "erlang", 0.95),
    ("eudatagrid", "eu datagrid software licen[cs]e", "datagrid", 0.95),
    ("fair", "usage of the works is permitted provided that this instrument is retained", "instrument", 1.0),
    ("frameworx-1.0", "frameworx (open )?licen[cs]e", "frameworx", 0.95),
    ("freebsd-doc", "freebsd documentation licen[cs]e", "freebsd", 0.95),
    ("fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty", "royalty", 1.0),
    ("fsful", "the free software foundation gives unlimited permission to copy( and or)? distribute", "unlimited", 0.95),
    ("giftware", "gift ?ware licen[cs]e|allegro is gift ?ware", "gift|giftware", 0.9),
    ("gl2ps", "gl2ps licen[cs]e", "gl2ps", 0.95),
    ("glide", "glide source code general public licen[cs]e", "glide", 0.95),
    ("gnuplot", "gnuplot licen[cs]e|not the right to distribute the complete modified source code", "gnuplot|modified", 0.95),
    ("gsoap-1.3b", "gsoap public licen[cs]e", "gsoap", 0.95),
    ("gust-font", "gust font (source )?licen[cs]e", "gust", 0.95),
    ("haskell-report", "the authors intend this report to belong to the entire haskell community", "haskell", 1.0),
    ("info-zip", "info zip licen[cs]e", "zip", 0.95),
    ("intel", "intel open source licen[cs]e", "intel", 0.95),
    ("intel-simplified", "intel simplified software licen[cs]e", "intel", 0.95),
    ("interbase-1.0", "interbase public licen[cs]e", "interbase", 0.95),
    ("ipa", "ipa font licen[cs]e", "ipa", 0.95),
    ("jasper-2.0", "jasper licen[cs]e( version 2 0)?", "jasper", 0.9),
    ("ldpl", "linux documentation project (copying )?licen[cs]e", "linux", 0.95),
    ("leptonica", "leptonica licen[cs]e", "leptonica", 0.95),
    ("liliq-p-1.1", "licence libre du québec permissive|liliq p( 1 1)?", "québec|liliq", 0.95),
    ("liliq-r-1.1", "licence libre du québec réciprocité|liliq r( 1 1)?", "québec|liliq", 0.95),
    ("linux-openib", "openib org bsd licen[cs]e", "openib", 0.95),
    ("lpl-1.02", "lucent public licen[cs]e( version)?( 1 02)?", "lucent", 0.95),
    ("miros", "miros licen[cs]e", "miros", 0.95),
    ("motosoto", "motosoto open source licen[cs]e", "motosoto", 0.95),
    ("mpich2", "mpich2? licen[cs]e", "mpich|mpich2", 0.9),
    ("ms-lpl", "microsoft limited public licen[cs]e", "microsoft", 0.95),
    ("ms-rsl", "microsoft reference source licen[cs]e", "microsoft", 0.95),
    ("ms-terms", "microsoft software licen[cs]e terms", "microsoft", 0.9),
    ("multics", "multics licen[cs]e", "multics", 0.95),
    ("nasa-1.3", "nasa open source agreement( version)?( 1 3)?", "nasa", 0.95),
    ("naumen", "naumen public licen[cs]e", "naumen", 0.95),
    ("nbpl-1.0", "net boolean public licen[cs]e", "boolean", 0.95),
    ("net-snmp", "net snmp licen[cs]e", "snmp", 0.95),
    ("netcdf", "netcdf licen[cs]e", "netcdf", 0.95),
    ("ngpl", "nethack general public licen[cs]e", "nethack", 0.95),
    ("nlod-2.0", "norwegian licen[cs]e for open government data|norsk lisens for offentlige data|nlod", "norwegian|lisens|nlod", 0.95),
    ("nokia", "nokia open source licen[cs]e", "nokia", 0.95),
    ("nosl", "netizen open source licen[cs]e", "netizen", 0.95),
    ("npl-1.1", "netscape public licen[cs]e( version)?( 1 1)?", "netscape", 0.95),
    ("nposl-3.0", "non ?profit open software licen[cs]e", "profit|nonprofit", 0.95),
    ("ntp", "ntp licen[cs]e", "ntp", 0.9),
    ("o-uda-1.0", "open use of data agreement|o uda 1 0", "agreement|uda", 0.95),
    ("oclc-2.0", "oclc research public licen[cs]e", "oclc", 0.95),
    ("ogc-1.0", "ogc software licen[cs]e", "ogc", 0.95),
    ("ogl-canada-2.0", "open government licen[cs]e canada", "canada", 0.95),
    ("oldap-2.8", "openldap public licen[cs]e( version)?( 2 8)?", "openldap", 0.95),
    ("opl-1.0", "open content licen[cs]e|opencontent licen[cs]e", "content|opencontent", 0.9),
    ("opubl-1.0", "open publication licen[cs]e", "publication", 0.95),
    ("oset-pl-2.1", "oset (foundation )?public licen[cs]e", "oset", 0.95),
    ("open-game-1.0a", "open game licen[cs]e( version)?( 1 0a)?", "game", 0.9),
    ("open-parliament-3.0", "open parliament licen[cs]e", "parliament", 0.95),
    ("parity-7.0.0", "parity public licen[cs]e", "parity", 0.95),
    ("prosperity-3.0.0", "prosperity public licen[cs]e", "prosperity", 0.95),
    ("qhull", "qhull (licen[cs]e|copyright)", "qhull", 0.95),
    ("qpl-1.0", "(the )?q public licen[cs]e|qpl 1 0", "q|qpl", 0.95),
    ("rhecos-1.1", "red hat ecos public licen[cs]e", "ecos", 0.95),
    ("rpl-1.5", "reciprocal public licen[cs]e( version)?( 1 5)?", "reciprocal", 0.95),
    ("rpsl-1.0", "realnetworks public source licen[cs]e", "realnetworks", 0.95),
    ("rsa-md", "rsa data security inc md[45] message digest algorithm", "rsa", 0.95),
    ("rscpl", "ricoh source code public licen[cs]e", "ricoh", 0.95),
    ("scea", "scea shared source licen[cs]e", "scea", 0.95),
    ("sendmail", "sendmail licen[cs]e", "sendmail", 0.95),
    ("sgi-b-2.0", "sgi free software licen[cs]e b", "sgi", 0.95),
    ("simpl-2.0", "simple public licen[cs]e", "simple", 0.95),
    ("sissl", "sun industry standards source licen[cs]e|sissl", "sun|sissl", 0.95),
    ("sleepycat", "sleepycat (public |software )?licen[cs]e|accompanied by information on how to obtain complete source code", "sleepycat|accompanied", 0.95),
    ("smlnj", "standard ml of new jersey (copyright|licen[cs]e)", "ml", 0.95),
    ("snia", "snia public licen[cs]e", "snia", 0.95),
    ("solderpad-0.51", "solderpad hardware licen[cs]e", "solderpad", 0.95),
    ("spl-1.0", "sun public licen[cs]e", "sun", 0.95),
    ("sugarcrm-1.1.3", "sugarcrm public licen[cs]e", "sugarcrm", 0.95),
    ("tapr-ohl-1.0", "tapr open hardware licen[cs]e", "tapr", 0.95),
    ("tcl", "tcl( tk)? licen[cs]e", "tcl", 0.9),
    ("tmate", "tmate open source licen[cs]e", "tmate", 0.95),
    ("torque-1.1", "torque (v2 5 )?software licen[cs]e", "torque", 0.95),
    ("ucl-1.0", "upstream compatibility licen[cs]e", "upstream", 0.95),
    ("unrar", "unrar licen[cs]e|cannot be used to (re ?create|develop) (the )?rar compression algorithm", "unrar|rar", 0.95),
    ("vostrom", "vostrom public licen[cs]e", "vostrom", 0.95),
    ("vsl-1.0", "vovida software licen[cs]e", "vovida", 0.95),
    ("w3c", "w3c (r )?(software|document)( notice)?( and document)?( notice)?( and)? licen[cs]e", "w3c", 0.95),
    ("watcom-1.0", "(sybase )?open watcom public licen[cs]e", "watcom", 0.95),
    ("xfree86-1.1", "xfree86 (project )?licen[cs]e", "xfree86", 0.95),
    ("ypl-1.1", "yahoo public licen[cs]e", "yahoo", 0.95),
    ("zend-2.0", "zend (engine )?licen[cs]e", "zend", 0.95),
    ("zimbra-1.3", "zimbra public licen[cs]e", "zimbra", 0.95),
    # source-available, model and vendor terms
    ("anti-996", "anti 996 licen[cs]e", "996", 0.95),
    ("cockroach", "cockroach( ?db)? community licen[cs]e", "cockroach|cockroachdb", 0.95),
    ("fsl-1.1", "functional source licen[cs]e( version)?( 1 1)?", "functional", 0.95),
    ("rsal-2", "redis source available licen[cs]e|rsalv2", "redis|rsalv2", 0.95),
    ("timescale", "timescale licen[cs]e", "timescale", 0.95),
    ("llama", "llama( [234]( [0-9])?)? community licen[cs]e", "llama", 0.95),
    ("gemma", "gemma terms of use", "gemma", 0.95),
    ("falcon", "falcon( [0-9]+b)?( tii)?( llm)? licen[cs]e", "falcon", 0.9),
    ("qwen", "(tongyi )?(qianwen|qwen) (research )?licen[cs]e", "qianwen|qwen", 0.95),
    ("nvidia-open-model", "nvidia open model licen[cs]e", "nvidia", 0.95),
    ("nvidia", "nvidia (source code |software )?licen[cs]e", "nvidia", 0.85),
    ("impact", "ai2 impact licen[cs]e", "ai2", 0.95),
    ("oracle-bcl", "(oracle|sun microsystems inc) binary code licen[cs]e", "binary", 0.95),
    ("oracle-otn", "oracle technology network (developer )?licen[cs]e", "oracle", 0.95),
    ("oracle-nftc", "oracle no fee terms and conditions", "oracle", 0.95),
    ("eula", "end user licen[cs]e agreement", "user", 0.7),
    # short forms of the Apache License; a server's release such as 2.0.52 is none
    ("apache-2", "apache( version| ?v)? ?2( 0)? (public |software |open source )?licen[cs]ed?|apache( ?v)? ?2 0(?! [0-9])|apachev2|asl( ?v)? ?2( 0)?", "apache|apachev|apachev2|apache2|asl|aslv|aslv2|asl2", 0.9),
    # notices without a named license
    ("public-domain", "(released|placed|dedicated|donated) (in|into|to) the public domain|public domain work", "domain", 0.85),
    ("all-rights-reserved", "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados", "rights|rechte|droits|derechos", 0.6),
    ("proprietary", "(proprietary and confidential|unauthori[sz]ed (copying|reproduction) .{0,60}prohibited)", "proprietary|unauthorized|unauthorised", 0.7),
]

#: Families whose members differ by version, variant or suffix; each member becomes one rule.
GNU_FAMILIES = {
    "agpl": ("(gnu )?affero general public licen[cs]e( agpl)?|(gnu )?agpl", "affero|agpl", ["1", "3"]),
    "lgpl": ("(gnu )?(lesser|library) general public licen[cs]e( lgpl)?|(gnu )?lgpl", "lesser|library|lgpl", ["2", "2.1", "3"]),
    "gfdl": ("(gnu )?free documentation licen[cs]e|(gnu )?fdl|gfdl", "documentation|fdl|gfdl", ["1.1", "1.2", "1.3"]),
    "gpl": ("(gnu )?general public licen[cs]e( gpl)?|(gnu )?gpl", "general|gpl", ["1", "2", "3"]),
}
VERSIONED = {
    "mpl": ("mozilla public licen[cs]e|mpl", "mozilla|mpl", ["1.0", "1.1", "2.0"]),
    "apache": ("apache (software )?licen[cs]e|licensed under apache", "apache", ["1.0", "1.1", "2.0"]),
    "epl": ("eclipse public licen[cs]e|epl", "eclipse|epl", ["1.0", "2.0"]),
    "eupl": ("european union public licen[cs]e|eupl", "european|eupl", ["1.1", "1.2"]),
    "lppl": ("latex project public licen[cs]e|lppl", "latex|lppl", ["1.2", "1.3"]),
    "zpl": ("zope public licen[cs]e|zpl", "zope|zpl", ["2.0", "2.1"]),
}
CC_VARIANTS = {
    "by-nc-sa": "(by|attribution) (nc|non ?commercial) (sa|share ?alike)",
    "by-nc-nd": "(by|attribution) (nc|non ?commercial) (nd|no ?deriv(ative)?s?( works)?)",
    "by-nc": "(by|attribution) (nc|non ?commercial)",
    "by-sa": "(by|attribution) (sa|share ?alike)",
    "by-nd": "(by|attribution) (nd|no ?deriv(ative)?s?( works)?)",
    "by": "(by|attribution)",
}
SHORT_NAMES = {"mit": "mit", "isc": "isc", "zlib": "zlib", "boost": "boost-1.0", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause", "new bsd": "bsd-3-clause", "simplified bsd": "bsd-2-clause", "bsd": "bsd"}


#: SPDX identifiers, as words, that differ from the label. Other labels are identifiers themselves, with or without ".0".
IDENTIFIERS = {
    "bsl 1 0": "boost-1.0", "busl 1 1": "bsl-1.1", "python 2 0": "psf-2.0", "artistic 1 0 perl": "artistic-1.0", "artistic 1 0 cl8": "artistic-1.0",
    "blueoak 1 0 0": "blue-oak-1.0", "mulanpsl 2 0": "mulan-psl-2", "mulanpsl 1 0": "mulan-psl-1", "lal 1 3": "free-art-1.3", "lal 1 2": "free-art-1.2",
    "odbl 1 0": "odbl", "pddl 1 0": "pddl", "odc by 1 0": "odc-by", "cdla permissive 1 0": "cdla-permissive", "cdla permissive 2 0": "cdla-permissive",
    "cdla sharing 1 0": "cdla-sharing", "polyform noncommercial 1 0 0": "polyform-nc", "polyform small business 1 0 0": "polyform-sb",
    "hippocratic 2 1": "hippocratic", "unicode dfs 2015": "unicode-dfs", "unicode dfs 2016": "unicode-dfs", "unicode 3 0": "unicode-dfs",
    "php 3 01": "php-3.01", "ogl uk 1 0": "ogl-uk-1.0", "ogl uk 2 0": "ogl-uk-2.0", "apsl 1 0": "apsl-1.0", "apsl 1 1": "apsl-1.1", "apsl 1 2": "apsl-1.2",
    "cecill 1 0": "cecill-1", "cecill 1 1": "cecill-1.1", "cecill 2 0": "cecill-2", "afl 2 0": "afl-2.0", "afl 2 1": "afl-2.1", "osl 1 0": "osl-1.0",
    "osl 2 0": "osl-2.0", "osl 2 1": "osl-2.1", "bsd 1 clause": "bsd-1-clause", "bsd 4 clause uc": "bsd-4-clause", "bsd 3 clause lbnl": "bsd-3-clause",
    "bsd source code": "bsd-source-code", "mpl 2 0 no copyleft exception": "mpl-2", "w3c 20150513": "w3c", "npl 1 0": "npl-1.0", "lpl 1 0": "lpl-1.0",
    "mit cmu": "mit-cmu", "mit modern variant": "mit", "efl 1 0": "efl-1.0", "ecl 1 0": "ecl-1.0", "zpl 1 1": "zpl-1.1", "copyleft next 0 3 1": "copyleft-next",
    "ijg short": "ijg", "tcp wrappers": "tcp-wrappers", "libtiff": "libtiff", "libpng 2 0": "libpng", "cern ohl 1 1": "cern-ohl-1.1", "wxwindows": "wxwindows",
    "fsfullr": "fsfullr", "latex2e": "latex2e", "mitnfa": "mitnfa", "afmparse": "afmparse", "xnet": "xnet", "nrl": "nrl", "nlpl": "nlpl", "newsletr": "newsletr",
}
TAG = re.compile("(?<= )spdx licen[cs]e identifier ")
#: What may stand between two identifiers of an expression: an exception, and then the next term.
JOINT = re.compile("(?: with(?: (?!or |and )[^ ]+){1,8})? (?:or|and) ")


def _joined(keys: str, versions: list[str]) -> str:
    """The keywords, and those words that have a version joined to them, such as gplv2 and gpl2."""
    numbers = sorted({v[0] for v in versions})
    return "|".join(key + end for key in keys.split("|") for end in ["", "v", *numbers, *(f"v{n}" for n in numbers)])


def _listed() -> list[tuple[str, str, str, float]]:
    rules = list(SIGNATURES)
    for name, (title, keys, versions) in GNU_FAMILIES.items():
        keys = _joined(keys, versions)
        for v in reversed(versions):
            digits = f"{v.replace('.', ' ')}( 0)?"
            number = f"(({title})( as published by the free software foundation)?( either)?( version| ?v)? ?{digits}|(version |v){digits} of the ({title}))"
            rules.append((f"{name}-{v}-or-later", f"{number}( of the licen[cs]e)? (or (at your option )?)(any )?(later|newer|greater)", keys, 1.0))
            rules.append((f"{name}-{v}-only", f"{number} only", keys, 1.0))
            rules.append((f"{name}-{v}", number, keys, 0.95))
        rules.append((name, title, keys, 0.8))
    for name, (title, keys, versions) in VERSIONED.items():
        keys = _joined(keys, versions)
        for v in reversed(versions):
            number = v.removesuffix(".0").replace(".", " ")
            rules.append((f"{name}-{v.removesuffix('.0')}", f"({title})( version| ?v)? ?{number}( 0)?", keys, 0.95))
        rules.append((name, title, keys, 0.75))
    for name, words in CC_VARIANTS.items():
        for v in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            rules.append((f"cc-{name}-{v}", f"(cc|creative commons) {words}( (international|unported|generic|licen[cs]e|version|v))* ?{v.replace('.', ' ')}", "cc|creative", 0.95))
        rules.append((f"cc-{name}", f"(cc|creative commons) {words}", "cc|creative", 0.85))
    rules.append(("cc0-1.0", "cc0( 1 0)?|cc zero|creative commons (zero|public domain dedication)", "cc0|zero|creative", 0.95))
    rules.append(("creative-commons", "creative commons licen[cs]e", "creative", 0.6))
    rules += [(label, f"{name} licen[cs]ed?", name if " " not in name else "bsd", 0.85) for name, label in SHORT_NAMES.items()]
    rules.append(("spdx-other", "spdx licen[cs]e identifier [^ ]+", "spdx", 0.6))
    return rules


@lru_cache(maxsize=1)
def rules() -> tuple[list[tuple[Rule, re.Pattern]], dict[str, list[int]]]:
    """All rules with their compiled expressions, by falling priority, and the rules of each keyword."""
    listed = _listed()
    made = [Rule(label, pattern, tuple(keys.split("|")), len(listed) - i, sure) for i, (label, pattern, keys, sure) in enumerate(listed)]
    by_keyword: dict[str, list[int]] = {}
    for i, rule in enumerate(made):
        for keyword in rule.keywords:
            by_keyword.setdefault(keyword, []).append(i)
    return [(r, re.compile(f"(?<= )(?:{r.pattern})(?= )")) for r in made], by_keyword


@lru_cache(maxsize=1)
def _identifiers() -> tuple[re.Pattern, dict[str, Rule]]:
    """An expression for one SPDX identifier, the longest first, and the rule that reports each."""
    labels = {r.label for r, _ in rules()[0]}
    named = {re.sub("[-.]", " ", form): label for label in labels for form in (label, re.sub(r"-([0-9])(?=-|$)", r"-\1.0", label))} | IDENTIFIERS
    made = {words: Rule(label, words, ("spdx",), len(rules()[0]) + 1, 1.0) for words, label in named.items()}
    return re.compile(f"(?:{'|'.join(sorted(made, key=len, reverse=True))})(?= )"), made


def tagged(words: str) -> list[tuple[int, int, Rule]]:
    """The licenses that SPDX tags name, every term of an expression by itself."""
    identifier, named = _identifiers()
    found = []
    for tag in TAG.finditer(words):
        start, at = tag.span()
        while m := identifier.match(words, at):
            found.append((start, m.end(), named[m[0]]))
            if not (joint := JOINT.match(words, m.end())):
                break
            start = at = joint.end()
    return found


def detect(words: str, present: set[str]) -> list[tuple[int, int, Rule]]:
    """The detections that no rule of higher priority covers, with their start and end.

    `words` are joined and enclosed by single spaces; `present` is the set of them.
    """
    signatures, by_keyword = rules()
    left = tagged(words) if "spdx" in present else []
    starts, reach = [], []  # sorted starts, and how far a detection from there or before goes
    for i in sorted({i for k in by_keyword.keys() & present for i in by_keyword[k]}):
        rule, signature = signatures[i]
        if len(starts) < len(left):
            left.sort(key=lambda d: d[:2])
            starts, reach = [d[0] for d in left], list(accumulate((d[1] for d in left), max))
        # matches of one rule don't overlap, so only earlier rules can cover one
        for m in signature.finditer(words):
            before = bisect_right(starts, m.start())
            if not before or reach[before - 1] < m.end():
                left.append((m.start(), m.end(), rule))
    return sorted(left, key=lambda d: d[:2])


def _scan():
    to_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    phrases = [(set(p.split()), re.compile(f"(?= {p} )"), label) for p, label in BASE_PHRASES.items()]
    keywords = rules()[1].keys()

    def one(text: str | None) -> tuple:
        found = WORD.findall((text or "").translate(to_lower))
        present = set(found)
        wanted = [(p, label) for needs, p, label in phrases if needs <= present]
        if not wanted and keywords.isdisjoint(present):
            return len(found), 0, None, None, "", "", 0.0, []
        words = f" {' '.join(found)} "
        spaces = list(accumulate(len(w) + 1 for w in found))  # where each word's space is
        base = [(bisect_right(spaces, m.start()), label) for p, label in wanted for m in p.finditer(words)]
        hits = detect(words, present)
        starts = [at for at, _ in base]
        base_labels = sorted({label for _, label in base})
        labels = sorted({r.label for _, _, r in hits} | set(base_labels))
        score = 1.0 if base else max((r.confidence for _, _, r in hits), default=0.0)
        places = [{"label": r.label, "first_word": bisect_right(spaces, a), "n_words": words.count(" ", a, b) + 1} for a, b, r in hits]
        return len(found), len(base), min(starts, default=None), max(starts, default=None), ",".join(base_labels), ",".join(labels), score, places

    return lambda texts: list(zip(*map(one, texts)))


def scan_licenses(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document with its words, base phrases, labels and detections.

    n_words counts the words; n_base, first_word and last_word count and place the base phrases (null
    without one). base_labels and labels are sorted and joined by commas; detections give each label's
    words. score is the confidence of the surest detection, 0 without one. Null texts count as empty.
    Repeated rows get equal answers. A kept column named like a result gives way to it. An empty table gives an empty result.
    """
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "detections array<struct<label: string, first_word: int, n_words: int>>"
    )
    return map_text(docs, keep, fields, _scan)
