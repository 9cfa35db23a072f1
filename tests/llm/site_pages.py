"""Synthetic page templates that mimic the markup of common site types.

In a template, ``[T]``, ``[H]``, ``[P]`` and ``[S]`` are the article's title, a heading, a paragraph
and a short block. ``[r]`` (a sentence) and ``[m]`` (a list of links) are boilerplate.
"""

import re
from itertools import count

_CONTENT_BLOCKS = {
    "T": "Harbour wall number {} to be rebuilt",
    "H": "What was tried in year {}",
    "P": "The council voted on day {} to rebuild the wall, which storms have broken twice since"
    " May. Work starts in spring, and boats will moor upriver until it ends.",
    "S": "Granite, {} tons",
}
_BOILERPLATE_BLOCKS = {
    "r": "I have lived here for forty years, and they said the same thing the last time too.",
    "m": "<ul><li><a href='/'>Home</a><li><a href='/n'>Local news</a>"
    "<li><a href='/s'>Sport</a></ul>",
}

SITE_TEMPLATES = {
    "blog": "<div id='page' class='site'><a class='skip-link' href='#c'>Skip to content</a>"
    "<header id='masthead'><p class='site-title'><a href='/'>Gazette</a></p><nav>[m]</nav></header>"
    "<div class='site-content'><main class='site-main'><article class='post-7 post type-post'>"
    "<header class='entry-header'><h1 class='entry-title'>[T]</h1></header>"
    "<div class='entry-content'><p>[P]<h2>[H]</h2><p>[P]<ul><li>[S]<li>[S]</ul></div>"
    "<footer class='entry-footer'>Posted in <a href='/n'>News</a></footer></article>"
    "<div id='comments' class='comments-area'><h2>Two thoughts</h2><ol class='comment-list'>"
    "<li><article class='comment-body'><div class='comment-content'><p>[r]</div></article></ol>"
    "</div></main><aside class='widget-area'>[m]</aside></div><footer>[r]</footer></div>",
    "wiki": "<div id='head'>[m]</div><div id='content' role='main'><h1 id='firstHeading'>[T]</h1>"
    "<div id='bodyContent'><div class='parser-output'><p>[P]<div id='toc' role='navigation'>[m]"
    "</div><h2><span class='headline' id='Advertising'>[H]</span></h2><p>[P]"
    "<h2><span class='headline' id='Legal'>[H]</span></h2><p>[P]</div></div></div>"
    "<div id='footer' role='contentinfo'>[r]</div>",
    "manual": "<div class='related' role='navigation'>[m]</div><div class='document'>"
    "<div class='body' role='main'><section id='search'><h1>[T]</h1><p>[P]"
    "<section id='header'><h2>[H]</h2><p>[P]<div class='highlight'><pre>[S]</pre></div></section>"
    "<section id='navigation'><h2>[H]</h2><p>[P]<dl><dt>[S]<dd><p>[P]</dl></section></section>"
    "</div><div class='docsidebar' role='navigation'>[m]</div></div><div class='footer'>[r]</div>",
    "page in one form": "<form id='form1' method='post'><input type='hidden'><div id='menu'>[m]"
    "</div><div id='content'><h1>[T]</h1><p>[P]<p>[P]<p>[P]</div><div id='footer'>[r]</div></form>",
    "article in one form": "<form><nav>[m]</nav><article><h1>[T]</h1><p>[P]<p>[P]</article>"
    "<aside><p>[r]</aside><footer>[r]</footer></form>",
    "code with remarks": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]"
    "<pre><code><span class='comment'>[S]</span></code></pre><p>[P]</article><footer>[r]</footer>",
    "table with header": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]<table><thead>"
    "<tr class='header'><th>[S]<th>[S]</thead><tbody><tr><td class='label'>[S]<td>[S]"
    "<tr><td class='label'>[S]<td>[S]</tbody></table><p>[P]</article><footer>[r]</footer>",
    "title apart": "<header>[m]</header><main><div class='hero'><h1>[T]</h1></div>"
    "<div class='grid'><article><p>[P]<p>[P]<h2>[H]</h2><p>[P]</article><aside><p>[r]</aside></div>"
    "</main><footer>[r]</footer>",
    "wrapped paragraphs": "<nav>[m]</nav><article><div><div><h1>[T]</h1></div></div>"
    + "<div class='x1'><div class='x2'><p>[P]</p></div></div>" * 4
    + "</article><footer>[r]</footer>",
    "teasers": "<nav>[m]</nav><main><article><h1>[T]</h1><p>[P]<p>[P]<p>[P]</article>"
    "<section><h2>More stories</h2>"
    + "<article><h3><a href='/o'>Ferry fares rise again</a></h3><p>[r]</article>" * 3
    + "</section></main><footer>[r]</footer>",
    "second-level title": "<div id='header'><h1>The Gazette</h1>[m]</div><div id='content'>"
    "<div class='post'><h2>[T]</h2><p>[P]<p>[P]</div></div><div id='sidebar'><p>[r]</div>",
    "run-together names": "<div id='topnav'>[m]</div><div id='maincontent'><h1>[T]</h1><p>[P]<p>[P]"
    "<div class='adbox'>[r]</div><p>[P]<div id='usercomments'><p>[r]<p>[r]</div></div>"
    "<div id='cookiebanner'><p>[r]</div><div id='pagefooter'><p>[r]</div>",
    "labelled regions": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]"
    "<div aria-label='Advertisement'><p>[r]</div><p>[P]"
    "<section aria-label='Comments'><p>[r]<p>[r]</section></article>",
    "quotation and figure": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]<blockquote><p>[P]"
    "</blockquote><figure><img src='w.png'><figcaption>[S]</figcaption></figure><p>[P]"
    "<details><summary>[H]</summary><p>[P]</details></article><footer>[r]</footer>",
    "recipe": "<nav>[m]</nav><article><h1>[T]</h1><h2>[H]</h2><ul>"
    + "<li>[S]" * 8
    + "</ul><h2>[H]</h2><ol><li><p>[P]<ul><li>[S]<li>[S]</ul><li><p>[P]</ol></article>",
    "named wrapper": "<div class='layout sidebar-right'><nav>[m]</nav>"
    "<div class='content-sidebar-wrap'><main><article><h1>[T]</h1><p>[P]<p>[P]</article></main>"
    "<aside><p>[r]</aside></div></div>",
    "sections with headers": "<nav>[m]</nav><article><header><h1>[T]</h1><p>[P]</header>"
    + "<section><header><h2>[H]</h2></header><p>[P]</section>" * 2
    + "</article><footer>[r]</footer>",
    "linked headings": "<nav>[m]</nav><article><h1><a href='/wall'>[T]</a></h1><p>[P]"
    "<h2 id='a'><a href='#a'>[H]</a></h2><p>[P]<h2 id='b'><a href='#b'>[H]</a></h2><p>[P]"
    "</article>",
    "opinion piece": "<nav>[m]</nav><article class='article comment'><h1>[T]</h1><p>[P]<p>[P]"
    "</article><div class='comments'><p>[r]<p>[r]</div><footer>[r]</footer>",
    "several titles": "<nav>[m]</nav><main><h1>[T]</h1><p>[P]<h1>[H]</h1><p>[P]<h1>[H]</h1><p>[P]"
    "</main><footer>[r]</footer>",
    "sources listed": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]<p><a href='/r'>[S]</a><p>[P]"
    "<h2>[H]</h2><ol><li><a href='/1'>[S]</a><li><a href='/2'>[S]</a></ol></article>",
    "news desk": "<div data-testid='masthead'>[m]</div><main><article><h1>[T]</h1>"
    "<div data-testid='text-block'><p>[P]</div><div data-testid='ad-slot'><p>[r]</div>"
    "<div data-testid='text-block'><p>[P]</div></article></main><div role='contentinfo'>[r]</div>",
    "notes": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]<p>[P]<section class='footnotes'><ol>"
    "<li><p>[S]<li><p>[P]</ol></section></article><footer>[r]</footer>",
    "questions": "<header>[m]</header><main><h1>[T]</h1>"
    + "<details><summary>[H]</summary><div><p>[P]</div></details>" * 3
    + "</main><footer>[m]<p>[r]</footer>",
    "verse": "<div id='nav'>[m]</div><div class='entry'><h1>[T]</h1>"
    + f"<div class='stanza'>{'<div>[S]</div>' * 4}</div>" * 3
    + "</div><div class='footer'>[r]</div>",
    "cards below": "<div class='navbar'>[m]</div><div class='container'><div class='post'>"
    "<h1>[T]</h1><p>[P]<p>[P]</div><div class='row'>"
    + "<div class='card'><h4><a href='/o'>Ferry fares rise</a></h4><p>[r]</div>" * 4
    + "</div></div>",
    "live report": "<nav>[m]</nav><article><h1>[T]</h1><p>[P]"
    + "<article><h2>[H]</h2><p>[P]</article>" * 3
    + "</article><footer>[r]</footer>",
    "forum below": "<div id='sitenav'>[m]</div><div id='storytext'><h1>[T]</h1><p>[P]<p>[P]</div>"
    "<div id='commentbox'><div><b>Ann</b><p>[r]<p>[r]</div>"
    "<div><b>Bo</b><p>[r]<p>[r]</div></div>",
    "long table": "<nav>[m]</nav><main><h1>[T]</h1><table><caption>[H]</caption>"
    + "<tr><th>[S]<td>[S]<td><a href='/x'>[S]</a>" * 6
    + "</table></main><footer>[r]</footer>",
    "page builder": "<header>[m]</header><div class='content'>"
    "<div class='b-row'><div class='b-col'><h1>[T]</h1></div></div>"
    + "<div class='b-row'><div class='b-col'><div><h2>[H]</h2></div><div><p>[P]</div></div></div>"
    * 3
    + "</div><footer>[r]</footer>",
}


def render_template(template: str) -> tuple[str, str]:
    """Return the rendered HTML and its main text, numbering content blocks to keep them unique."""
    blocks, counter = [], count(1)

    def render_placeholder(match: re.Match) -> str:
        if match[1] in _BOILERPLATE_BLOCKS:
            return _BOILERPLATE_BLOCKS[match[1]]
        blocks.append(_CONTENT_BLOCKS[match[1]].format(next(counter)))
        return blocks[-1]

    return re.sub(r"\[(\w)]", render_placeholder, template), "\n".join(blocks)
